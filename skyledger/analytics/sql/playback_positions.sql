-- Each aircraft's latest point of the last 1200 s at every multiple of 900 s.
WITH points AS (
    SELECT * FROM position_reports
    WHERE icao24 IS NOT NULL AND time_position IS NOT NULL
        AND latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY seq) = 1
),
frames AS (
    SELECT *, (floor(time_position / 900)::BIGINT + ahead) * 900 AS frame_ts
    FROM points, unnest([0, 1, 2]) AS steps (ahead)
)
SELECT frame_ts, icao24, seq, latitude, longitude, altitude, velocity * 3.6e0 AS velocity_kmh,
    frame_ts - time_position AS age_s
FROM frames
WHERE age_s BETWEEN 0 AND 1200
QUALIFY row_number() OVER (PARTITION BY frame_ts, icao24 ORDER BY age_s) = 1
