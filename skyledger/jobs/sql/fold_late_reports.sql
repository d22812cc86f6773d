-- The flights of all reports, and how many flights the timely reports alone make of each.
WITH RECURSIVE used AS (
    SELECT DISTINCT seq, icao24, time_position, floor(epoch(received_at)) - time_position > 3600 AS is_late
    FROM position_reports
    WHERE icao24 IS NOT NULL AND time_position IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
gaps AS (
    SELECT *, time_position - lag(time_position) OVER (PARTITION BY icao24 ORDER BY time_position, seq) AS gap_s,
        time_position - lag(time_position) OVER (PARTITION BY icao24, is_late ORDER BY time_position, seq) AS own_gap_s
    FROM used
),
seconds AS (SELECT DISTINCT icao24, time_position FROM used),
hops AS MATERIALIZED (
    SELECT here.icao24, here.time_position, there.time_position AS next_ts
    FROM seconds AS here
    ASOF JOIN seconds AS there ON here.icao24 = there.icao24 AND here.time_position + 300 <= there.time_position
),
kept (icao24, time_position) AS (
    SELECT icao24, time_position FROM gaps WHERE gap_s IS NULL OR gap_s > 1200
    UNION
    SELECT icao24, next_ts FROM kept JOIN hops USING (icao24, time_position)
),
labelled AS (
    SELECT gaps.*, kept.icao24 IS NOT NULL AND gap_s IS DISTINCT FROM 0 AS is_waypoint,
        count(*) FILTER (gap_s > 1200) OVER (PARTITION BY icao24 ORDER BY time_position, seq) AS flight_no
    FROM gaps LEFT JOIN kept USING (icao24, time_position)
)
SELECT icao24, min(time_position) AS start_ts, max(time_position) AS last_ts, count(*) AS reports,
    count(*) FILTER (is_late) AS late_reports, count(*) FILTER (is_waypoint) AS waypoints,
    max(time_position) FILTER (is_waypoint) AS last_waypoint_ts,
    count(*) FILTER (NOT is_late AND coalesce(own_gap_s > 1200, true)) AS earlier_flights,
    CASE
        WHEN late_reports = 0 THEN 'untouched'
        WHEN earlier_flights = 0 THEN 'new'
        WHEN earlier_flights = 1 THEN 'amended'
        ELSE 'joined'
    END AS flight_change
FROM labelled
GROUP BY icao24, flight_no
