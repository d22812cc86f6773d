-- Each usable report with its flight, its place in it, and whether it is a waypoint.
WITH RECURSIVE used AS (
    SELECT DISTINCT * FROM position_reports
    WHERE time_position IS NOT NULL AND icao24 IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
gaps AS (
    SELECT *, time_position - lag(time_position) OVER (PARTITION BY icao24 ORDER BY time_position, seq) AS gap_s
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
        count(*) FILTER (gap_s IS NULL OR gap_s > 1200)
            OVER (PARTITION BY icao24 ORDER BY time_position, seq) AS flight_no
    FROM gaps LEFT JOIN kept USING (icao24, time_position)
)
SELECT seq, icao24, time_position, gap_s, flight_no,
    row_number() OVER (PARTITION BY icao24, flight_no ORDER BY time_position, seq) AS point_no, is_waypoint
FROM labelled
