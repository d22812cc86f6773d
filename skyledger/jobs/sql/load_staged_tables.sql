-- The dumped rows of each table by the first rule that they break.
WITH aircraft AS (
    SELECT aircraft_id,
        CASE
            WHEN aircraft_id IS NULL THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY aircraft_id) > 1 THEN 'duplicate_key'
            WHEN count(transponder_hex) OVER (PARTITION BY transponder_hex) > 1 THEN 'duplicate_transponder'
            WHEN length(transponder_hex) > 24 OR length(origin_country) > 100 THEN 'too_wide'
            ELSE 'loaded'
        END AS outcome
    FROM staged_aircrafts
),
dependants (table_name, row_key, aircraft_ref_id, callsign, route_json) AS (
    SELECT 'staged_status', aircraft_ref_id::VARCHAR, aircraft_ref_id, callsign, NULL FROM staged_status
    UNION ALL
    SELECT 'staged_sessions', session_uuid, aircraft_ref_id, callsign, route_json FROM staged_sessions
),
outcomes AS (
    SELECT 'staged_aircrafts' AS table_name, outcome FROM aircraft
    UNION ALL
    SELECT table_name,
        CASE
            WHEN row_key IS NULL OR aircraft_ref_id IS NULL THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY table_name, row_key) > 1 THEN 'duplicate_key'
            WHEN length(callsign) > 20 THEN 'too_wide'
            WHEN aircraft_ref_id NOT IN (SELECT aircraft_id FROM aircraft WHERE outcome = 'loaded')
                THEN 'orphan'
            WHEN route_json IS NOT NULL AND try(json_type(route_json)) IS DISTINCT FROM 'ARRAY'
                THEN 'bad_route'
            ELSE 'loaded'
        END
    FROM dependants
)
SELECT table_name, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL
