-- Each poller's streaks of polls without status 200.
WITH polls AS (
    SELECT *, count(*) FILTER (status_code = 200) OVER run AS streak, lead(polled_at) OVER run AS next_at
    FROM api_polls
    WINDOW run AS (PARTITION BY run_id ORDER BY poll_id)
)
SELECT run_id, min(poll_id) AS first_poll_id, first(polled_at ORDER BY poll_id) AS started_at,
    count(*) AS bad_polls, count(*) FILTER (status_code = 429) AS rate_limited,
    last(next_at ORDER BY poll_id) AS recovered_at
FROM polls
WHERE status_code IS DISTINCT FROM 200
GROUP BY run_id, streak
