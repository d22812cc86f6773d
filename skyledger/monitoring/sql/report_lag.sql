-- The age of reports on arrival for every hour from the first arrival to the last.
WITH lags AS (
    SELECT DISTINCT seq, date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour_start,
        CASE WHEN time_position > 0 THEN floor(epoch(received_at))::BIGINT - time_position END AS lag_s
    FROM position_reports
),
ranked AS (
    SELECT *, count(lag_s) OVER (PARTITION BY hour_start ORDER BY lag_s) AS at_or_below,
        count(lag_s) OVER (PARTITION BY hour_start) AS known
    FROM lags
),
calendar AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM lags
)
SELECT hour_start, count(seq) AS reports, count(lag_s) AS timed, count(*) FILTER (lag_s > 180) AS late,
    min(lag_s) FILTER (at_or_below * 100 >= known * 50) AS p50_lag_s,
    min(lag_s) FILTER (at_or_below * 100 >= known * 95) AS p95_lag_s, max(lag_s) AS max_lag_s
FROM calendar LEFT JOIN ranked USING (hour_start)
GROUP BY hour_start
