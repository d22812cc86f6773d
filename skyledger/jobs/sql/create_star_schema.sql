-- The columns of the three warehouse tables, with how many rows have a value in each.
WITH tables AS (
    SELECT 'dim_aircrafts' AS table_name, count(*) AS row_count,
        ['aircraft_id', 'transponder_hex', 'origin_country', 'created_at'] AS names,
        [count(aircraft_id), count(transponder_hex), count(origin_country), count(created_at)] AS filled
    FROM dim_aircrafts
    UNION ALL
    SELECT 'live_status', count(*),
        ['aircraft_ref_id', 'callsign', 'current_lat', 'current_lon',
            'altitude_meters', 'velocity_kmh', 'heading_deg', 'last_contact_ts'],
        [count(aircraft_ref_id), count(callsign), count(current_lat), count(current_lon),
            count(altitude_meters), count(velocity_kmh), count(heading_deg), count(last_contact_ts)]
    FROM live_status
    UNION ALL
    SELECT 'flight_sessions', count(*),
        ['session_uuid', 'aircraft_ref_id', 'callsign', 'start_time', 'end_time', 'route_waypoints'],
        [count(session_uuid), count(aircraft_ref_id), count(callsign),
            count(start_time), count(end_time), count(route_waypoints)]
    FROM flight_sessions
)
SELECT table_name, column_name, place::INT AS ordinal,
    column_name IN ('aircraft_id', 'session_uuid', 'aircraft_ref_id') AS is_required,
    row_count, filled[place] AS filled_count
FROM tables, unnest(names) WITH ORDINALITY AS listing (column_name, place)
