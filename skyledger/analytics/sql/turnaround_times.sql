-- Each flight against its aircraft's flight before.
WITH waypoints AS (
    SELECT session_uuid, point.ts, point.lat, point.lon,
        row_number() OVER (PARTITION BY session_uuid ORDER BY point.ts, place) AS waypoint_no
    FROM flight_sessions, unnest(route_waypoints) WITH ORDINALITY AS route (point, place)
    WHERE point.ts IS NOT NULL AND abs(point.lat) <= 90 AND abs(point.lon) <= 180
),
ends AS (
    SELECT session_uuid, count(*) AS waypoints, max(ts) - min(ts) AS tracked_s,
        arg_min(lat, waypoint_no) AS first_lat, arg_min(lon, waypoint_no) AS first_lon,
        arg_max(lat, waypoint_no) AS last_lat, arg_max(lon, waypoint_no) AS last_lon
    FROM waypoints
    GROUP BY session_uuid
),
pairs AS (
    SELECT session_uuid, aircraft_ref_id, first_lat, first_lon, lag(session_uuid) OVER history AS previous_uuid,
        floor(epoch(start_time))::BIGINT - lag(floor(epoch(end_time))::BIGINT) OVER history AS ground_s,
        lag(last_lat) OVER history AS from_lat, lag(last_lon) OVER history AS from_lon
    FROM flight_sessions LEFT JOIN ends USING (session_uuid)
    WHERE start_time IS NOT NULL
    WINDOW history AS (PARTITION BY aircraft_ref_id ORDER BY start_time, session_uuid)
)
SELECT session_uuid, aircraft_ref_id, previous_uuid, ground_s,
    2 * 6371 * asin(sqrt(
        sin(radians(first_lat - from_lat) / 2) ^ 2
        + cos(radians(from_lat)) * cos(radians(first_lat))
        * sin(radians(first_lon - from_lon) / 2) ^ 2
    )) AS moved_km
FROM pairs
WHERE previous_uuid IS NOT NULL
