-- The flights whose changes of heading add up to a full circle or more.
WITH points AS (
    SELECT * FROM position_reports
    WHERE icao24 IS NOT NULL AND time_position IS NOT NULL
        AND true_track BETWEEN 0 AND 360
    QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY seq) = 1
),
turns AS (
    SELECT *, coalesce(time_position - lag(time_position) OVER track > 1200, true) AS starts_flight,
        (floor(true_track) - lag(floor(true_track)) OVER track + 540) % 360 - 180 AS turn
    FROM points
    WINDOW track AS (PARTITION BY icao24 ORDER BY time_position)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_flight) OVER (PARTITION BY icao24 ORDER BY time_position) AS flight_no
    FROM turns
)
SELECT icao24, min(time_position) AS start_ts, max(time_position) AS end_ts, count(*) AS reports,
    (sum(turn) FILTER (NOT starts_flight))::BIGINT AS net_turn_deg
FROM numbered
GROUP BY icao24, flight_no
HAVING abs(net_turn_deg) >= 360
