-- Positioned rows per hour of arrival and registered country.
WITH registered AS (
    SELECT * FROM dim_aircrafts
    WHERE transponder_hex IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transponder_hex ORDER BY aircraft_id) = 1
)
SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour_start,
    CASE WHEN aircraft_id IS NULL THEN '(unregistered)'
        ELSE coalesce(registered.origin_country, '(unknown)') END AS country,
    count(*) AS reports, avg(velocity * 3.6e0) AS avg_kmh, max(altitude) AS max_altitude
FROM position_reports LEFT JOIN registered ON icao24 = transponder_hex
WHERE icao24 IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
