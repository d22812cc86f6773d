-- Each stored flight's problems, with overlaps found by comparing every two flights of an aircraft.
WITH timed AS (
    SELECT *, [point.ts FOR point IN route_waypoints IF point.ts IS NOT NULL] AS times FROM flight_sessions
),
checked AS (
    SELECT session_uuid, aircraft_ref_id, [times[i + 1] - times[i] FOR i IN range(1, len(times))] AS steps,
        start_time IS NULL AS no_start,
        end_time < start_time AS ends_before_start,
        EXISTS (
            SELECT 1 FROM flight_sessions AS other
            WHERE other.aircraft_ref_id = timed.aircraft_ref_id AND other.session_uuid <> timed.session_uuid
                AND other.end_time > other.start_time AND timed.end_time > timed.start_time
                AND other.start_time < timed.end_time AND timed.start_time < other.end_time
        ) AS overlap,
        coalesce(len(route_waypoints), 0) = 0 AS no_route,
        len(route_waypoints) > len([
            point FOR point IN route_waypoints
            IF point.ts IS NOT NULL AND abs(point.lat) <= 90 AND abs(point.lon) <= 180
        ]) AS bad_waypoint,
        list_min(steps) < 0 AS out_of_order,
        len([step FOR step IN steps IF step BETWEEN 0 AND 299]) > 0 AS too_close
    FROM timed
)
SELECT session_uuid, aircraft_ref_id, problem
FROM checked UNPIVOT (
    applies FOR problem
    IN (no_start, ends_before_start, overlap, no_route, bad_waypoint, out_of_order, too_close)
)
WHERE applies
