-- The reports that have a non-zero position and fit the tables.
WITH reports AS (SELECT DISTINCT * FROM position_reports),
stripped AS (
    SELECT *,
        regexp_replace(callsign, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS bare_callsign
    FROM reports
),
storable AS (
    SELECT * REPLACE (CASE WHEN callsign <> '' THEN bare_callsign END AS callsign)
    FROM stripped
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND length(icao24) <= 24
        AND coalesce(length(bare_callsign), 0) <= 20 AND coalesce(length(origin_country), 0) <= 100
)
SELECT seq, icao24, callsign, origin_country, longitude, latitude, altitude,
    velocity * 3.6e0 AS velocity_kmh, true_track, time_position
FROM storable
WHERE latitude <> 0 AND longitude <> 0
