-- The live table after each registered aircraft's last arrival has replaced its row.
WITH stripped AS (
    SELECT *,
        regexp_replace(callsign, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS bare_callsign
    FROM position_reports
),
usable AS (
    SELECT * REPLACE (CASE WHEN callsign <> '' THEN bare_callsign END AS callsign)
    FROM stripped
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND coalesce(length(bare_callsign), 0) <= 20
),
latest AS (
    SELECT icao24 AS transponder_hex,
        first_value(origin_country) OVER (PARTITION BY icao24 ORDER BY seq) AS origin_country,
        callsign, latitude AS current_lat, longitude AS current_lon, altitude AS altitude_meters,
        velocity * 3.6e0 AS velocity_kmh, true_track AS heading_deg, time_position AS last_contact_ts
    FROM usable
    QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY seq DESC) = 1
),
registered AS (
    SELECT * FROM dim_aircrafts
    WHERE transponder_hex IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transponder_hex ORDER BY aircraft_id) = 1
),
updates AS (
    SELECT aircraft_id AS aircraft_ref_id, latest.* EXCLUDE (transponder_hex, origin_country)
    FROM latest JOIN registered USING (transponder_hex)
)
SELECT updates.*,
    CASE WHEN live_status.aircraft_ref_id IS NULL THEN 'inserted' ELSE 'replaced' END AS status_change,
    live_status.last_contact_ts AS previous_contact_ts
FROM updates LEFT JOIN live_status USING (aircraft_ref_id)
UNION ALL
SELECT *, 'untouched', last_contact_ts FROM live_status ANTI JOIN updates USING (aircraft_ref_id)
