-- The live view from those 180 s batches in which no report breaks a column width.
WITH received AS (
    SELECT DISTINCT *, floor(epoch(received_at) / 180) AS batch_no
    FROM position_reports
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
stripped AS (
    SELECT *,
        regexp_replace(callsign, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS bare_callsign
    FROM received
),
failed AS (
    SELECT batch_no FROM stripped
    WHERE length(icao24) > 24 OR length(origin_country) > 100
        OR (icao24 IS NOT NULL AND length(bare_callsign) > 20)
),
applied AS (
    SELECT * REPLACE (CASE WHEN callsign <> '' THEN bare_callsign END AS callsign)
    FROM stripped
    WHERE icao24 IS NOT NULL AND batch_no NOT IN (SELECT batch_no FROM failed)
),
latest AS (
    SELECT icao24 AS transponder_hex,
        first_value(origin_country) OVER (PARTITION BY icao24 ORDER BY seq) AS origin_country,
        callsign, latitude AS current_lat, longitude AS current_lon, altitude AS altitude_meters,
        velocity * 3.6e0 AS velocity_kmh, true_track AS heading_deg, time_position AS last_contact_ts
    FROM applied
    QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY seq DESC) = 1
),
counts AS (SELECT icao24 AS transponder_hex, count(*) AS stored_reports FROM applied GROUP BY ALL)
SELECT transponder_hex, origin_country, stored_reports,
    callsign, current_lat, current_lon, altitude_meters, velocity_kmh, heading_deg, last_contact_ts
FROM latest JOIN counts USING (transponder_hex)
