-- Positioned reports by day and country, by each alone, and in total.
WITH reports AS (
    SELECT DISTINCT *, (received_at AT TIME ZONE 'UTC')::DATE::VARCHAR AS arrival,
        coalesce(origin_country, '(unknown)') AS origin
    FROM position_reports
    WHERE icao24 IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT ['day_country', 'day', 'country', 'total'][grouping(arrival, origin) + 1] AS grain,
    coalesce(arrival, '(all)') AS arrival_date, coalesce(origin, '(all)') AS country, count(*) AS reports,
    count(DISTINCT icao24) AS aircraft, avg(velocity * 3.6e0) AS avg_kmh, avg(altitude) AS avg_altitude
FROM reports
GROUP BY CUBE (arrival, origin)
HAVING count(*) > 0
