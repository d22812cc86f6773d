-- The waypoints that the reports, taken one by one in arrival order, add to each aircraft's current flight.
WITH RECURSIVE registered AS (
    SELECT * FROM dim_aircrafts
    WHERE transponder_hex IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transponder_hex ORDER BY aircraft_id) = 1
),
current_flights AS (
    SELECT * FROM flight_sessions
    WHERE end_time IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY aircraft_ref_id ORDER BY start_time DESC NULLS LAST, session_uuid
    ) = 1
),
arrivals AS MATERIALIZED (
    SELECT aircraft_id, seq, time_position, latitude, longitude
    FROM position_reports JOIN registered ON icao24 = transponder_hex
    WHERE time_position IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
route (aircraft_id, stored_uuid, waypoint_no, seq, ts, lat, lon) AS (
    SELECT aircraft_id, session_uuid, coalesce(len(route_waypoints), 0)::INT, NULL::BIGINT,
        list_max([point.ts FOR point IN route_waypoints]), NULL::DOUBLE, NULL::DOUBLE
    FROM registered LEFT JOIN current_flights ON aircraft_id = aircraft_ref_id
    UNION ALL
    SELECT aircraft_id, stored_uuid, waypoint_no + 1, min(arrivals.seq), arg_min(time_position, arrivals.seq),
        arg_min(latitude, arrivals.seq), arg_min(longitude, arrivals.seq)
    FROM route JOIN arrivals USING (aircraft_id)
    WHERE coalesce(arrivals.seq > route.seq, true) AND coalesce(time_position >= ts + 300, true)
    GROUP BY aircraft_id, stored_uuid, waypoint_no
)
SELECT aircraft_id AS aircraft_ref_id, stored_uuid, waypoint_no, ts, lat, lon FROM route WHERE seq IS NOT NULL
