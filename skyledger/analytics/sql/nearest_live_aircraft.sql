-- The three nearest others of each active aircraft, found by measuring every pair.
WITH active AS (
    SELECT * FROM live_status
    WHERE last_contact_ts >= 1714995600 AND abs(current_lat) <= 90 AND abs(current_lon) <= 180
        AND isfinite(current_lat + current_lon)
),
pairs AS (
    SELECT a.aircraft_ref_id, b.aircraft_ref_id AS neighbour_id,
        2 * 6371 * asin(sqrt(
            sin(radians(b.current_lat - a.current_lat) / 2) ^ 2
            + cos(radians(a.current_lat)) * cos(radians(b.current_lat))
            * sin(radians(b.current_lon - a.current_lon) / 2) ^ 2
        )) AS distance_km,
        b.altitude_meters - a.altitude_meters AS altitude_diff_m
    FROM active AS a JOIN active AS b ON a.aircraft_ref_id <> b.aircraft_ref_id
)
SELECT aircraft_ref_id,
    row_number() OVER (PARTITION BY aircraft_ref_id ORDER BY distance_km, neighbour_id)::INT AS neighbour_rank,
    neighbour_id, distance_km, altitude_diff_m
FROM pairs
QUALIFY neighbour_rank <= 3
