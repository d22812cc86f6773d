-- The ids that dumped status and flight rows refer to but that no dumped aircraft has.
WITH referrers AS (
    SELECT 'staged_status' AS table_name, aircraft_ref_id FROM staged_status
    UNION ALL
    SELECT 'staged_sessions', aircraft_ref_id FROM staged_sessions
)
SELECT table_name, aircraft_ref_id, count(*) AS row_count
FROM referrers ANTI JOIN staged_aircrafts ON aircraft_ref_id = aircraft_id
WHERE aircraft_ref_id IS NOT NULL
GROUP BY ALL
