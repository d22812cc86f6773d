-- The hundred directed pairs of half-degree cells with most closed flights.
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
links AS (
    SELECT aircraft_ref_id, tracked_s,
        floor(first_lat * 2)::INT AS from_lat_cell, floor(first_lon * 2)::INT AS from_lon_cell,
        floor(last_lat * 2)::INT AS to_lat_cell, floor(last_lon * 2)::INT AS to_lon_cell
    FROM ends JOIN flight_sessions USING (session_uuid)
    WHERE end_time IS NOT NULL AND (from_lat_cell <> to_lat_cell OR from_lon_cell <> to_lon_cell)
)
SELECT
    row_number() OVER (ORDER BY count(*) DESC, from_lat_cell, from_lon_cell, to_lat_cell, to_lon_cell)::INT
        AS route_rank,
    from_lat_cell, from_lon_cell, to_lat_cell, to_lon_cell, count(*) AS flights,
    count(DISTINCT aircraft_ref_id) AS aircraft, median(tracked_s) AS median_s
FROM links
GROUP BY from_lat_cell, from_lon_cell, to_lat_cell, to_lon_cell
QUALIFY route_rank <= 100
