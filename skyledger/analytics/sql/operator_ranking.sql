-- Flights per week and operator code.
WITH weekly AS (
    SELECT date_trunc('week', start_time AT TIME ZONE 'UTC')::DATE AS week_start,
        upper(replace(callsign, ' ', '')[:3]) AS operator_code, count(*) AS flights,
        count(DISTINCT aircraft_ref_id) AS aircraft
    FROM flight_sessions
    WHERE start_time IS NOT NULL AND regexp_matches(replace(callsign, ' ', ''), '^[A-Za-z]{3}[0-9]')
    GROUP BY ALL
)
SELECT *, flights / sum(flights) OVER (PARTITION BY week_start) AS week_share,
    rank() OVER (PARTITION BY week_start ORDER BY flights DESC)::INT AS week_rank,
    coalesce((
        SELECT flights FROM weekly AS earlier
        WHERE earlier.operator_code = weekly.operator_code AND earlier.week_start = weekly.week_start - 7
    ), 0) AS previous_flights
FROM weekly
