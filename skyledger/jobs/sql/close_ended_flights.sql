-- Each flight after the open flights of silent aircraft have been ended.
WITH status AS (
    SELECT aircraft_ref_id, to_timestamp(last_contact_ts) AS last_contact,
        coalesce(1714996800 - last_contact_ts > 1200, false) AS silent
    FROM live_status
)
SELECT session_uuid, aircraft_ref_id, start_time,
    coalesce(end_time, CASE WHEN silent THEN greatest(last_contact, start_time) END) AS end_time,
    end_time IS NULL AND coalesce(silent, false) AS closed_now, coalesce(NOT silent, false) AS still_live
FROM flight_sessions LEFT JOIN status USING (aircraft_ref_id)
