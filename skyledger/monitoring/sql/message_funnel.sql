-- Messages by hour and by the first step of the processor that loses them.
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
),
stripped AS (
    SELECT *,
        regexp_replace(callsign, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS bare_callsign
    FROM decoded
),
fates AS (
    SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour_start,
        CASE
            WHEN NOT readable THEN 'unreadable'
            WHEN latitude IS NULL OR longitude IS NULL THEN 'no_position'
            WHEN icao24 IS NULL THEN 'no_key'
            WHEN length(icao24) > 24 OR length(origin_country) > 100 OR length(bare_callsign) > 20
                THEN 'too_wide'
            ELSE 'stored'
        END AS fate
    FROM stripped
)
SELECT hour_start, count(*) AS messages, count(*) FILTER (fate = 'unreadable') AS unreadable,
    count(*) FILTER (fate = 'no_position') AS no_position, count(*) FILTER (fate = 'no_key') AS no_key,
    count(*) FILTER (fate = 'too_wide') AS too_wide, count(*) FILTER (fate = 'stored') AS "stored"
FROM fates
GROUP BY hour_start
