-- The first delivery of each aircraft and second, and whether any other differs from it.
SELECT icao24, time_position, min(seq) AS seq, first(latitude ORDER BY seq) AS latitude,
    first(longitude ORDER BY seq) AS longitude, first(altitude ORDER BY seq) AS altitude,
    first(velocity ORDER BY seq) AS velocity, count(*) AS row_count, count(DISTINCT seq) AS deliveries,
    count(DISTINCT [latitude, longitude, altitude, velocity]) > 1 AS conflicting
FROM position_reports
WHERE icao24 IS NOT NULL AND time_position IS NOT NULL
GROUP BY icao24, time_position
