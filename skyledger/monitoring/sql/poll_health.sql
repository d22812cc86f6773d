-- Polls by hour and kind of status, with the share answered in the hour and in the last 24.
WITH hourly AS (
    SELECT date_trunc('hour', polled_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS polls,
        count(*) FILTER (status_code = 200) AS answered, count(*) FILTER (status_code = 429) AS rate_limited,
        count(*) FILTER (status_code IS NULL) AS no_response,
        count(*) FILTER (status_code NOT IN (200, 429)) AS http_errors, count(DISTINCT run_id) AS runs
    FROM api_polls
    GROUP BY ALL
)
SELECT *, answered / polls AS availability,
    sum(answered) OVER last_day / sum(polls) OVER last_day AS availability_24h
FROM hourly
WINDOW last_day AS (ORDER BY hour_start RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)
