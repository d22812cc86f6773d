-- Each stored flight with the flight that it and all rows linked to it by overlaps become.
WITH RECURSIVE named AS (
    SELECT session_uuid, aircraft_ref_id, start_time, end_time,
        translate(callsign, 'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name
    FROM flight_sessions
    WHERE end_time > start_time AND name <> ''
),
links AS MATERIALIZED (
    SELECT own.session_uuid AS reached_uuid, other.session_uuid AS linked_uuid
    FROM named AS own JOIN named AS other USING (aircraft_ref_id, name)
    WHERE own.start_time < other.end_time AND other.start_time < own.end_time
),
reached (session_uuid, reached_uuid) AS (
    SELECT session_uuid, session_uuid FROM flight_sessions
    UNION
    SELECT session_uuid, linked_uuid FROM reached JOIN links USING (reached_uuid)
),
members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY kept_uuid) AS copies
    FROM flight_sessions
    JOIN (SELECT session_uuid, min(reached_uuid) AS kept_uuid FROM reached GROUP BY ALL) USING (session_uuid)
),
seconds AS MATERIALIZED (
    SELECT DISTINCT kept_uuid, point.ts
    FROM members, unnest(route_waypoints) AS route (point)
    WHERE copies > 1 AND point.ts IS NOT NULL AND abs(point.lat) <= 90 AND abs(point.lon) <= 180
),
hops AS MATERIALIZED (
    SELECT here.kept_uuid, here.ts, there.ts AS next_ts
    FROM seconds AS here ASOF JOIN seconds AS there ON here.kept_uuid = there.kept_uuid AND here.ts + 300 <= there.ts
),
kept (kept_uuid, ts) AS (
    SELECT kept_uuid, min(ts) FROM seconds GROUP BY ALL
    UNION
    SELECT kept_uuid, next_ts FROM kept JOIN hops USING (kept_uuid, ts)
)
SELECT session_uuid, kept_uuid, copies, aircraft_ref_id,
    min(start_time) OVER (PARTITION BY kept_uuid) AS start_time,
    max(end_time) OVER (PARTITION BY kept_uuid) AS end_time,
    coalesce(CASE WHEN copies > 1 THEN thinned ELSE len(route_waypoints) END, 0)::INT AS waypoints
FROM members LEFT JOIN (SELECT kept_uuid, count(*) AS thinned FROM kept GROUP BY ALL) USING (kept_uuid)
