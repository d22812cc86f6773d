-- Each flight's usable waypoints, time, distances and mean speed.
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
legs AS (
    SELECT a.session_uuid,
        sum(2 * 6371 * asin(sqrt(
            sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat))
            * sin(radians(b.lon - a.lon) / 2) ^ 2
        ))) AS km
    FROM waypoints AS a
    JOIN waypoints AS b ON a.session_uuid = b.session_uuid AND a.waypoint_no + 1 = b.waypoint_no
    GROUP BY a.session_uuid
)
SELECT session_uuid, aircraft_ref_id, coalesce(waypoints, 0)::INT AS waypoints, tracked_s,
    CASE WHEN tracked_s IS NOT NULL THEN coalesce(km, 0) END AS flown_km,
    2 * 6371 * asin(sqrt(
        sin(radians(last_lat - first_lat) / 2) ^ 2
        + cos(radians(first_lat)) * cos(radians(last_lat))
        * sin(radians(last_lon - first_lon) / 2) ^ 2
    )) AS direct_km,
    CASE WHEN tracked_s > 0 THEN flown_km * 3600 / tracked_s END AS avg_kmh
FROM flight_sessions LEFT JOIN ends USING (session_uuid) LEFT JOIN legs USING (session_uuid)
