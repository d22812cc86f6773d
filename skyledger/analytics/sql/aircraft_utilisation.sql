-- The seconds of each day in which at least one closed flight of an aircraft was under way.
WITH flights AS (
    SELECT aircraft_ref_id, floor(epoch(start_time))::BIGINT AS start_ts, floor(epoch(end_time))::BIGINT AS end_ts
    FROM flight_sessions
    WHERE end_ts > start_ts
),
changes AS (
    SELECT aircraft_ref_id, midnight, unnest([1, -1]) AS change,
        unnest([greatest(start_ts, midnight), least(end_ts, midnight + 86400)]) AS moment
    FROM flights, unnest(range(floor(start_ts / 86400)::BIGINT * 86400, end_ts, 86400)) AS calendar (midnight)
),
sweep AS (
    SELECT *, sum(change) OVER in_day AS under_way, lead(moment) OVER in_day - moment AS lasts_s
    FROM changes
    WINDOW in_day AS (PARTITION BY aircraft_ref_id, midnight ORDER BY moment)
)
SELECT aircraft_ref_id, (to_timestamp(midnight) AT TIME ZONE 'UTC')::DATE AS flight_date,
    (sum(lasts_s) FILTER (under_way > 0))::BIGINT AS airborne_s, count(*) FILTER (change = 1) AS flights
FROM sweep
GROUP BY ALL
