-- Each transponder after the sound rows of the dump have been merged into the stored tables.
WITH distinct_aircraft AS (
    SELECT * FROM staged_aircrafts
    QUALIFY count(aircraft_id) OVER (PARTITION BY aircraft_id) = 1
        AND count(transponder_hex) OVER (PARTITION BY transponder_hex) = 1
),
sound_aircraft AS (
    SELECT * FROM distinct_aircraft WHERE length(transponder_hex) <= 24 AND coalesce(length(origin_country), 0) <= 100
),
stored AS (
    SELECT aircraft_id, transponder_hex, origin_country FROM dim_aircrafts
    WHERE transponder_hex IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transponder_hex ORDER BY aircraft_id) = 1
),
aircraft AS (
    FROM stored
    UNION ALL
    SELECT (SELECT coalesce(max(aircraft_id), 0) FROM dim_aircrafts) + row_number() OVER (ORDER BY aircraft_id),
        transponder_hex, origin_country
    FROM sound_aircraft ANTI JOIN stored USING (transponder_hex)
),
own_ids AS (
    SELECT sound_aircraft.aircraft_id AS aircraft_ref_id, aircraft.aircraft_id
    FROM sound_aircraft JOIN aircraft USING (transponder_hex)
),
contacts (aircraft_id, last_contact_ts) AS (
    SELECT aircraft_ref_id, last_contact_ts FROM live_status
    UNION ALL
    SELECT aircraft_id, last_contact_ts
    FROM (FROM staged_status QUALIFY count(*) OVER (PARTITION BY aircraft_ref_id) = 1)
    JOIN own_ids USING (aircraft_ref_id)
    WHERE coalesce(length(callsign), 0) <= 20
),
owners (aircraft_id) AS (
    SELECT aircraft_ref_id FROM flight_sessions
    UNION ALL
    SELECT aircraft_id
    FROM (FROM staged_sessions QUALIFY count(session_uuid) OVER (PARTITION BY session_uuid) = 1)
    JOIN own_ids USING (aircraft_ref_id)
    WHERE coalesce(length(callsign), 0) <= 20 AND (route_json IS NULL OR try(json_type(route_json)) = 'ARRAY')
        AND session_uuid NOT IN (SELECT session_uuid FROM flight_sessions)
)
SELECT *,
    (SELECT max(last_contact_ts) FROM contacts WHERE contacts.aircraft_id = aircraft.aircraft_id) AS last_contact_ts,
    (SELECT count(*) FROM owners WHERE owners.aircraft_id = aircraft.aircraft_id) AS flights
FROM aircraft
