-- The moves between successive track points that are over 10 km and faster than 1500 km/h.
WITH points AS (
    SELECT * FROM position_reports
    WHERE icao24 IS NOT NULL AND time_position IS NOT NULL
        AND latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY seq) = 1
),
moves AS (
    SELECT *, lag(seq) OVER track AS previous_seq, time_position - lag(time_position) OVER track AS gap_s,
        lag(latitude) OVER track AS from_lat, lag(longitude) OVER track AS from_lon
    FROM points
    WINDOW track AS (PARTITION BY icao24 ORDER BY time_position)
)
SELECT seq, icao24, time_position, previous_seq, gap_s,
    2 * 6371 * asin(sqrt(
        sin(radians(latitude - from_lat) / 2) ^ 2
        + cos(radians(from_lat)) * cos(radians(latitude))
        * sin(radians(longitude - from_lon) / 2) ^ 2
    )) AS distance_km,
    distance_km * 3600 / gap_s AS implied_kmh
FROM moves
WHERE distance_km > 10 AND implied_kmh > 1500
