-- Each answered poll's aircraft against those of its poller's answered poll before.
WITH bodies AS (
    SELECT *,
        CASE WHEN status_code = 200 AND try(json_type(body)) = 'OBJECT' THEN body::JSON END AS document
    FROM api_polls
),
polls AS (
    SELECT poll_id, run_id, list_distinct(json_extract_string(document, '$.states[*][0]')) AS codes
    FROM bodies
    WHERE document IS NOT NULL
),
pairs AS (
    SELECT *, lag(poll_id) OVER run AS previous_poll_id, coalesce(lag(codes) OVER run, []) AS previous_codes
    FROM polls
    WINDOW run AS (PARTITION BY run_id ORDER BY poll_id)
)
SELECT poll_id, run_id, previous_poll_id, len(codes) AS aircraft,
    len(list_intersect(codes, previous_codes)) AS stayed, aircraft - stayed AS appeared,
    len(previous_codes) - stayed AS vanished
FROM pairs
