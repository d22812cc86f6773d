-- The pairs of aircraft with points within 10 s, 300 m of altitude and 5 km.
WITH points AS (
    SELECT * FROM position_reports
    WHERE icao24 IS NOT NULL AND time_position IS NOT NULL
        AND latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY seq) = 1
),
pairs AS (
    SELECT a.icao24 AS icao24_a, b.icao24 AS icao24_b, a.time_position AS ts_a, b.time_position AS ts_b,
        2 * 6371 * asin(sqrt(
            sin(radians(b.latitude - a.latitude) / 2) ^ 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(b.longitude - a.longitude) / 2) ^ 2
        )) AS distance_km
    FROM points AS a
    JOIN points AS b ON b.time_position BETWEEN a.time_position - 10 AND a.time_position + 10
    WHERE (a.icao24 < b.icao24 AND abs(a.altitude - b.altitude) < 300) IS TRUE
)
SELECT icao24_a, icao24_b, count(*) AS close_pairs, min(distance_km) AS min_distance_km,
    min(least(ts_a, ts_b)) AS first_ts, max(greatest(ts_a, ts_b)) AS last_ts
FROM pairs
WHERE distance_km <= 5
GROUP BY ALL
