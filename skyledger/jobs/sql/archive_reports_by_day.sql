-- The readable messages of each day of arrival.
WITH documents AS (
    SELECT seq, received_at,
        CASE WHEN encode(content) = payload AND try(json_type(content)) = 'OBJECT'
            THEN try_cast(content AS JSON) END AS document
    FROM (SELECT *, decode(payload, 'replace') AS content FROM topic_messages)
),
decoded AS (
    SELECT seq, received_at, document IS NOT NULL AS readable, document ->> 'icao24' AS icao24,
        document ->> 'callsign' AS callsign, document ->> 'origin_country' AS origin_country,
        CASE WHEN json_type(document, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(document ->> 'longitude' AS DOUBLE) END AS longitude,
        CASE WHEN json_type(document, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(document ->> 'latitude' AS DOUBLE) END AS latitude,
        CASE WHEN json_type(document, '$.altitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(document ->> 'altitude' AS DOUBLE) END AS altitude,
        CASE WHEN json_type(document, '$.velocity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(document ->> 'velocity' AS DOUBLE) END AS velocity,
        CASE WHEN json_type(document, '$.true_track') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(document ->> 'true_track' AS DOUBLE) END AS true_track,
        CASE WHEN json_type(document, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(document ->> 'timestamp' AS BIGINT) END AS time_position
    FROM documents
)
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS arrival_date, count(*) AS reports,
    count(*) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL) AS positioned,
    count(DISTINCT icao24) AS aircraft, min(seq) AS first_seq, max(seq) AS last_seq
FROM decoded
WHERE readable
GROUP BY ALL
