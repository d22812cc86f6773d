-- The chains of adjoining steps with the same vertical phase.
WITH points AS (
    SELECT * FROM position_reports
    WHERE icao24 IS NOT NULL AND time_position IS NOT NULL
        AND isfinite(altitude)
    QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY seq) = 1
),
steps AS (
    SELECT icao24, time_position AS from_ts, lead(time_position) OVER track AS to_ts,
        altitude AS from_m, lead(altitude) OVER track AS to_m
    FROM points
    WINDOW track AS (PARTITION BY icao24 ORDER BY time_position)
),
phased AS (
    SELECT *, (to_m - from_m) / (to_ts - from_ts) AS rate,
        CASE WHEN rate > 2 THEN 'climb' WHEN rate < -2 THEN 'descent' ELSE 'level' END AS phase
    FROM steps
    WHERE to_ts - from_ts <= 1200
),
chained AS (
    SELECT *, to_ts - sum(to_ts - from_ts) OVER (PARTITION BY icao24, phase ORDER BY from_ts) AS chain_no
    FROM phased
)
SELECT icao24, min(from_ts) AS start_ts, max(to_ts) AS end_ts, phase, count(*) AS step_count,
    arg_min(from_m, from_ts) AS start_altitude, arg_max(to_m, to_ts) AS end_altitude
FROM chained
GROUP BY icao24, phase, chain_no
