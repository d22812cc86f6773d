-- Per transponder on the topic: an id in first-seen order, its first country and its last status.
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
storable AS (
    SELECT * REPLACE (CASE WHEN callsign <> '' THEN bare_callsign END AS callsign)
    FROM stripped
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND length(icao24) <= 24
        AND coalesce(length(bare_callsign), 0) <= 20 AND coalesce(length(origin_country), 0) <= 100
),
latest AS (
    SELECT icao24 AS transponder_hex,
        first_value(origin_country) OVER (PARTITION BY icao24 ORDER BY seq) AS origin_country,
        callsign, latitude AS current_lat, longitude AS current_lon, altitude AS altitude_meters,
        velocity * 3.6e0 AS velocity_kmh, true_track AS heading_deg, time_position AS last_contact_ts
    FROM storable
    QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY seq DESC) = 1
),
ids AS (
    SELECT icao24 AS transponder_hex, row_number() OVER (ORDER BY min(seq)) AS aircraft_id
    FROM storable
    GROUP BY icao24
)
SELECT aircraft_id, latest.* FROM latest JOIN ids USING (transponder_hex)
