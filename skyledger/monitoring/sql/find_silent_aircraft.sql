-- The status rows that are more than 1200 s old at the snapshot.
SELECT aircraft_ref_id, transponder_hex, callsign, last_contact_ts, 1714996800 - last_contact_ts AS silent_s,
    (
        SELECT count(*) FROM flight_sessions AS flight
        WHERE flight.aircraft_ref_id = live_status.aircraft_ref_id AND end_time IS NULL
    ) AS open_flights
FROM live_status LEFT JOIN dim_aircrafts ON aircraft_ref_id = aircraft_id
WHERE silent_s > 1200
