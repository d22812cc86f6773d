-- Per transponder on the topic: its flights and waypoints, and its status unless it has fallen silent.
WITH RECURSIVE documents AS (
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
used AS (
    SELECT * FROM decoded
    WHERE length(icao24) <= 24 AND latitude IS NOT NULL AND longitude IS NOT NULL
        AND floor(epoch(received_at)) - time_position <= 3600
),
gaps AS (
    SELECT *, time_position - lag(time_position) OVER (PARTITION BY icao24 ORDER BY time_position, seq) AS gap_s
    FROM used
),
seconds AS (SELECT DISTINCT icao24, time_position FROM used),
hops AS MATERIALIZED (
    SELECT here.icao24, here.time_position, there.time_position AS next_ts
    FROM seconds AS here
    ASOF JOIN seconds AS there ON here.icao24 = there.icao24 AND here.time_position + 300 <= there.time_position
),
kept (icao24, time_position) AS (
    SELECT icao24, time_position FROM gaps WHERE gap_s IS NULL OR gap_s > 1200
    UNION
    SELECT icao24, next_ts FROM kept JOIN hops USING (icao24, time_position)
),
labelled AS (
    SELECT gaps.*, kept.icao24 IS NOT NULL AND gap_s IS DISTINCT FROM 0 AS is_waypoint,
        count(*) FILTER (gap_s IS NULL OR gap_s > 1200)
            OVER (PARTITION BY icao24 ORDER BY time_position, seq) AS flight_no
    FROM gaps LEFT JOIN kept USING (icao24, time_position)
),
status AS (
    SELECT icao24, latitude AS current_lat, longitude AS current_lon, time_position AS last_contact_ts
    FROM used
    WHERE (SELECT max(time_position) FROM used) - time_position <= 1200
    QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY time_position DESC, seq DESC) = 1
)
SELECT icao24 AS transponder_hex, max(flight_no) AS flights,
    (last_contact_ts IS NOT NULL)::BIGINT AS open_flights, count(*) FILTER (is_waypoint) AS waypoints,
    current_lat, current_lon, last_contact_ts
FROM labelled LEFT JOIN status USING (icao24)
GROUP BY ALL
