-- The positioned aircraft that are not silent at the snapshot, with identity and current flight.
WITH current_flights AS (
    SELECT aircraft_ref_id, session_uuid, start_time FROM flight_sessions
    WHERE end_time IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY aircraft_ref_id ORDER BY start_time DESC NULLS LAST, session_uuid
    ) = 1
)
SELECT aircraft_ref_id, transponder_hex, origin_country, callsign, current_lat, current_lon, altitude_meters,
    velocity_kmh, heading_deg, 1714996800 - last_contact_ts AS age_s, session_uuid, start_time
FROM live_status
LEFT JOIN current_flights USING (aircraft_ref_id)
LEFT JOIN dim_aircrafts ON aircraft_ref_id = aircraft_id
WHERE current_lat IS NOT NULL AND current_lon IS NOT NULL AND age_s <= 1200
