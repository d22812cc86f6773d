-- What the deletion requests do to every requested or registered aircraft.
WITH requests AS (SELECT DISTINCT aircraft_id FROM aircraft_deletions WHERE aircraft_id IS NOT NULL),
owned AS (SELECT aircraft_ref_id AS aircraft_id, count(*) AS flights FROM flight_sessions GROUP BY ALL),
outcomes AS (
    SELECT aircraft_id,
        CASE
            WHEN dim_aircrafts.aircraft_id IS NULL THEN 'unknown'
            WHEN requests.aircraft_id IS NULL THEN 'kept'
            WHEN flights > 0 THEN 'blocked'
            ELSE 'deleted'
        END AS outcome,
        coalesce(flights, 0) AS flights, aircraft_id IN (SELECT aircraft_ref_id FROM live_status) AS had_status
    FROM requests FULL JOIN dim_aircrafts USING (aircraft_id) LEFT JOIN owned USING (aircraft_id)
)
SELECT *, outcome IN ('kept', 'blocked') AS in_dimension, had_status AND outcome <> 'deleted' AS has_status
FROM outcomes
