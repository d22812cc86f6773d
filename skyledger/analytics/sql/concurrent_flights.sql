-- The number of flights under way, counted second by second and then summed up by hour.
WITH flights AS (
    SELECT floor(epoch(start_time))::BIGINT AS start_ts,
        coalesce(floor(epoch(end_time))::BIGINT, 1714996800) AS end_ts
    FROM flight_sessions
),
per_second AS (
    SELECT moment, count(*) AS under_way
    FROM (SELECT unnest(range(start_ts, end_ts)) AS moment FROM flights)
    GROUP BY moment
)
SELECT date_trunc('hour', to_timestamp(moment) AT TIME ZONE 'UTC') AS hour_start,
    max(under_way) AS peak_flights, first(moment ORDER BY under_way DESC, moment) AS peak_ts,
    sum(under_way) / 3600 AS mean_flights
FROM per_second
GROUP BY ALL
