-- The objects in those dumped routes that are JSON lists, with null for each mistyped field.
WITH lists AS (
    SELECT *, CASE WHEN try(json_type(route_json)) = 'ARRAY' THEN route_json::JSON END AS route
    FROM staged_sessions
)
SELECT session_uuid, aircraft_ref_id, place::INT AS waypoint_no,
    CASE WHEN json_type(point, '$.ts') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(point ->> 'ts' AS BIGINT) END AS ts,
    CASE WHEN json_type(point, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(point ->> 'lat' AS DOUBLE) END AS lat,
    CASE WHEN json_type(point, '$.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(point ->> 'lon' AS DOUBLE) END AS lon
FROM lists, unnest(json_extract(route, '$[*]')) WITH ORDINALITY AS elements (point, place)
WHERE json_type(point) = 'OBJECT'
