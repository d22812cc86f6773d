-- The ways in which each aircraft's status and open flights contradict each other.
WITH flying AS (
    SELECT aircraft_ref_id, count(*) AS flights, max(start_time) AS latest_start
    FROM flight_sessions
    WHERE end_time IS NULL
    GROUP BY ALL
),
aircraft AS (
    SELECT aircraft_ref_id, live_status.aircraft_ref_id IS NOT NULL AS has_status,
        coalesce(flights, 0) AS open_flights, last_contact_ts, latest_start
    FROM live_status FULL JOIN flying USING (aircraft_ref_id)
)
SELECT aircraft_ref_id, problem, open_flights, last_contact_ts
FROM aircraft, LATERAL (
    VALUES
        ('no_open_flight', open_flights = 0),
        ('not_live', NOT has_status),
        ('several_open', open_flights > 1),
        ('contact_before_start', last_contact_ts < epoch(latest_start))
) AS checks (problem, applies)
WHERE applies
