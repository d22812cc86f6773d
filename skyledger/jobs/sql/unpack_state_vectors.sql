-- Every vector of the good polls, typed and unfiltered.
WITH bodies AS (
    SELECT *,
        CASE WHEN status_code = 200 AND try(json_type(body)) = 'OBJECT' THEN body::JSON END AS document
    FROM api_polls
),
vectors AS (
    SELECT poll_id, (place - 1)::INT AS vector_index,
        CASE WHEN json_type(vector) = 'ARRAY' THEN json_array_length(vector)::INT END AS slot_count,
        vector ->> 0 AS icao24, vector ->> 1 AS callsign, vector ->> 2 AS origin_country,
        try_cast(vector ->> 5 AS DOUBLE) AS longitude, try_cast(vector ->> 6 AS DOUBLE) AS latitude,
        try_cast(vector ->> 7 AS DOUBLE) AS altitude, try_cast(vector ->> 9 AS DOUBLE) AS velocity,
        try_cast(vector ->> 10 AS DOUBLE) AS true_track, try_cast(vector ->> 3 AS BIGINT) AS time_position
    FROM bodies, unnest(json_extract(document, '$.states[*]')) WITH ORDINALITY AS states (vector, place)
)
SELECT * FROM vectors
