-- The repeated values of unique columns and the nulls of required columns in the dump.
WITH cells (table_name, column_name, content, is_unique, is_required) AS (
    SELECT 'staged_aircrafts', 'aircraft_id', aircraft_id::VARCHAR, true, true FROM staged_aircrafts
    UNION ALL
    SELECT 'staged_aircrafts', 'transponder_hex', transponder_hex, true, false FROM staged_aircrafts
    UNION ALL
    SELECT 'staged_status', 'aircraft_ref_id', aircraft_ref_id::VARCHAR, true, true FROM staged_status
    UNION ALL
    SELECT 'staged_sessions', 'session_uuid', session_uuid, true, true FROM staged_sessions
    UNION ALL
    SELECT 'staged_sessions', 'aircraft_ref_id', aircraft_ref_id::VARCHAR, false, true FROM staged_sessions
)
SELECT table_name, column_name, CASE WHEN content IS NULL THEN 'missing' ELSE 'duplicate' END AS violation,
    coalesce(content, '') AS key_value, count(*) AS row_count
FROM cells
WHERE CASE WHEN content IS NULL THEN is_required ELSE is_unique END
GROUP BY table_name, column_name, content
HAVING content IS NULL OR count(*) > 1
