-- The fewest links from the place with most departures to each other place.
WITH RECURSIVE waypoints AS (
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
),
edges AS MATERIALIZED (
    SELECT [from_lat_cell, from_lon_cell] AS src, [to_lat_cell, to_lon_cell] AS dst FROM links
),
places AS MATERIALIZED (
    SELECT cell, count(*) FILTER (cell = src) AS departures
    FROM (SELECT *, unnest([src, dst]) AS cell FROM edges)
    GROUP BY cell
),
walks (cell, legs) AS (
    (SELECT cell, 0 FROM places ORDER BY departures DESC, cell LIMIT 1)
    UNION
    SELECT dst, legs + 1 FROM walks JOIN edges ON cell = src WHERE legs < (SELECT count(*) FROM places)
)
SELECT cell[1] AS lat_cell, cell[2] AS lon_cell, departures, min(legs) AS legs
FROM places LEFT JOIN walks USING (cell)
GROUP BY ALL
