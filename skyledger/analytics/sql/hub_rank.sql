-- PageRank over the flown links after 200 plain steps, which is within 1e-14 of the solution.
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
    SELECT cell, count(*) FILTER (cell = src) AS departures, count(*) FILTER (cell = dst) AS arrivals,
        count(*) OVER () AS n
    FROM (SELECT *, unnest([src, dst]) AS cell FROM edges)
    GROUP BY cell
),
ranks (step, cell, departures, score) AS (
    SELECT 0, cell, departures, 1 / n FROM places
    UNION ALL
    SELECT step + 1, cell, departures, 0.15 / n + 0.85 * (coalesce(inflow, 0) + stranded / n)
    FROM places
    LEFT JOIN (
        SELECT dst, sum(score / departures) AS inflow FROM ranks JOIN edges ON cell = src GROUP BY dst
    ) ON cell = dst
    JOIN (
        SELECT step, coalesce(sum(score) FILTER (departures = 0), 0) AS stranded FROM ranks GROUP BY step
    ) ON step < 200
)
SELECT cell[1] AS lat_cell, cell[2] AS lon_cell, departures, arrivals, score
FROM places JOIN ranks USING (cell, departures)
WHERE step = 200
