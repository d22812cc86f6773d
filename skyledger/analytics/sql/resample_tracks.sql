-- The track points that fall on a whole minute, and the whole minutes between neighbouring points.
WITH points AS (
    SELECT * FROM position_reports
    WHERE icao24 IS NOT NULL AND time_position IS NOT NULL
        AND latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY seq) = 1
),
steps AS (
    SELECT *, lead(time_position) OVER track - time_position AS step_s,
        lead(latitude) OVER track - latitude AS north, lead(longitude) OVER track - longitude AS east,
        lead(altitude) OVER track - altitude AS up
    FROM points
    WINDOW track AS (PARTITION BY icao24 ORDER BY time_position)
    QUALIFY step_s <= 1200
),
between_points AS (
    SELECT *, (grid_ts - time_position) / step_s AS part,
        longitude + (east - CASE WHEN abs(east) > 180 THEN 360 * sign(east)::INT ELSE 0 END) * part AS unwrapped
    FROM steps,
        unnest(range(floor(time_position / 60)::BIGINT * 60 + 60, time_position + step_s, 60)) AS grid (grid_ts)
)
SELECT icao24, time_position AS grid_ts, latitude, longitude, altitude, false AS interpolated
FROM points
WHERE time_position % 60 = 0
UNION ALL
SELECT icao24, grid_ts, latitude + north * part,
    unwrapped - CASE WHEN abs(unwrapped) > 180 THEN 360 * sign(unwrapped)::INT ELSE 0 END,
    altitude + up * part, true
FROM between_points
