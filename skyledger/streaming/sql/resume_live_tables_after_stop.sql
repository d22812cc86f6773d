-- The live view after an uninterrupted run over the archive, starting from the stored tables.
WITH stripped AS (
    SELECT *,
        regexp_replace(callsign, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS bare_callsign
    FROM position_reports
),
storable AS (
    SELECT * REPLACE (CASE WHEN callsign <> '' THEN bare_callsign END AS callsign)
    FROM stripped
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND length(icao24) <= 24
        AND coalesce(length(bare_callsign), 0) <= 20 AND coalesce(length(origin_country), 0) <= 100
),
latest AS (
    SELECT icao24 AS transponder_hex,
        first_value(origin_country) OVER (PARTITION BY icao24 ORDER BY seq) AS origin_country,
        callsign, latitude AS current_lat, longitude AS current_lon, altitude AS altitude_meters,
        velocity * 3.6e0 AS velocity_kmh, true_track AS heading_deg, time_position AS last_contact_ts
    FROM storable
    QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY seq DESC) = 1
),
registered AS (
    SELECT * FROM dim_aircrafts
    WHERE transponder_hex IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transponder_hex ORDER BY aircraft_id) = 1
)
SELECT transponder_hex, aircraft_id IS NULL AS is_new,
    CASE WHEN is_new THEN latest.origin_country ELSE registered.origin_country END AS origin_country,
    callsign, current_lat, current_lon, altitude_meters, velocity_kmh, heading_deg, last_contact_ts
FROM latest LEFT JOIN registered USING (transponder_hex)
UNION ALL
SELECT transponder_hex, false, origin_country,
    callsign, current_lat, current_lon, altitude_meters, velocity_kmh, heading_deg, last_contact_ts
FROM registered JOIN live_status ON aircraft_id = aircraft_ref_id
WHERE transponder_hex NOT IN (SELECT transponder_hex FROM latest)
