-- Each flight's complete waypoints in time order, as JSON, in which infinity is 1e999 and NaN is text.
WITH routes AS (
    SELECT session_uuid, list(point ORDER BY point.ts, place) AS route
    FROM flight_sessions, unnest(route_waypoints) WITH ORDINALITY AS stored_route (point, place)
    WHERE point.ts IS NOT NULL AND point.lat IS NOT NULL AND point.lon IS NOT NULL
    GROUP BY session_uuid
)
SELECT session_uuid, aircraft_ref_id,
    coalesce(replace(replace(to_json(route)::VARCHAR, 'NaN', '"NaN"'), 'Infinity', '1e999'), '[]') AS route_json,
    coalesce(len(route), 0)::INT AS waypoints, route[1].ts AS first_ts, route[-1].ts AS last_ts
FROM flight_sessions LEFT JOIN routes USING (session_uuid)
