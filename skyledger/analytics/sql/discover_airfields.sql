-- The peaks that cells of route ends lead to, one pointer at a time.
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
sides AS (
    SELECT unnest([true, false]) AS is_departure, unnest([first_lat, last_lat]) AS lat,
        unnest([first_lon, last_lon]) AS lon
    FROM ends JOIN flight_sessions USING (session_uuid)
    WHERE end_time IS NOT NULL AND waypoints >= 2
),
located AS (SELECT *, [floor(lat * 8)::INT, floor(lon * 8)::INT] AS cell FROM sides),
cells AS (SELECT cell, count(*) AS busy FROM located GROUP BY cell),
pointers AS MATERIALIZED (
    SELECT a.cell, first(b.cell ORDER BY b.busy DESC, b.cell) AS parent
    FROM cells AS a JOIN cells AS b ON abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1
    GROUP BY a.cell
),
climb (cell, peak) AS (
    SELECT cell, parent FROM pointers
    UNION
    SELECT climb.cell, parent FROM climb JOIN pointers ON peak = pointers.cell
)
SELECT peak[1] AS peak_lat_cell, peak[2] AS peak_lon_cell, count(DISTINCT cell) AS cells,
    count(*) FILTER (is_departure) AS departures, count(*) FILTER (NOT is_departure) AS arrivals,
    avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM located JOIN climb USING (cell)
WHERE peak IN (SELECT cell FROM pointers WHERE cell = parent)
GROUP BY peak
HAVING count(*) >= 5
