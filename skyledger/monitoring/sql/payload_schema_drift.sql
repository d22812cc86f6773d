-- The top-level field names and JSON types of readable payloads.
WITH documents AS (
    SELECT seq, received_at,
        CASE WHEN encode(content) = payload AND try(json_type(content)) = 'OBJECT'
            THEN try_cast(content AS JSON) END AS document
    FROM (SELECT *, decode(payload, 'replace') AS content FROM topic_messages)
),
fields AS (
    SELECT DISTINCT seq, field.key AS field_name,
        CASE field.type
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BIGINT' THEN 'integer'
            WHEN 'UBIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN 'number'
            ELSE lower(field.type)
        END AS json_type
    FROM documents, json_each(document) AS field
)
SELECT field_name, json_type, count(*) AS messages, min(seq) AS first_seq, max(seq) AS last_seq,
    CASE
        WHEN field_name IN ('icao24', 'callsign', 'origin_country') THEN json_type IN ('string', 'null')
        WHEN field_name = 'timestamp' THEN json_type IN ('integer', 'null')
        WHEN field_name IN ('longitude', 'latitude', 'altitude', 'velocity', 'true_track')
            THEN json_type IN ('integer', 'number', 'null')
        ELSE false
    END AS expected
FROM fields
GROUP BY field_name, json_type
