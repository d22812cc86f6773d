-- Each poll's outcome, with its vectors and those of them that have a non-zero position.
WITH bodies AS (
    SELECT *,
        CASE WHEN status_code = 200 AND try(json_type(body)) = 'OBJECT' THEN body::JSON END AS document
    FROM api_polls
),
vectors AS (
    SELECT poll_id, (place - 1)::INT AS vector_index,
        CASE WHEN json_type(vector) = 'ARRAY' THEN json_array_length(vector)::INT END AS slot_count,
        vector ->> 0 AS icao24, vector ->> 1 AS callsign, vector ->> 2 AS origin_country,
        try_cast((vector -> 5)::VARCHAR AS DOUBLE) AS longitude, try_cast((vector -> 6)::VARCHAR AS DOUBLE) AS latitude,
        try_cast(vector ->> 7 AS DOUBLE) AS altitude, try_cast(vector ->> 9 AS DOUBLE) AS velocity,
        try_cast(vector ->> 10 AS DOUBLE) AS true_track, try_cast(vector ->> 3 AS BIGINT) AS time_position
    FROM bodies, unnest(json_extract(document, '$.states[*]')) WITH ORDINALITY AS states (vector, place)
),
counts AS (
    SELECT poll_id, count(*) AS vectors, count(*) FILTER (latitude <> 0 AND longitude <> 0) AS published
    FROM vectors
    GROUP BY poll_id
)
SELECT poll_id, status_code,
    CASE
        WHEN status_code IS NULL THEN 'failed'
        WHEN status_code = 429 THEN 'rate_limited'
        WHEN status_code <> 200 THEN 'http_error'
        WHEN document IS NULL THEN 'failed'
        WHEN coalesce((document -> 'states')::VARCHAR, 'null') IN ('null', '[]') THEN 'empty'
        WHEN json_type(document, '$.states') <> 'ARRAY' THEN 'failed'
        ELSE 'ok'
    END AS outcome,
    coalesce(vectors, 0) AS vectors, coalesce(published, 0) AS published
FROM bodies LEFT JOIN counts USING (poll_id)
