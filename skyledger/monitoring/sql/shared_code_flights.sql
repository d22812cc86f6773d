-- The flights per code and call sign that overlap in time with another call sign's flight on that code.
WITH named AS (
    SELECT DISTINCT icao24, time_position,
        translate(regexp_replace(callsign, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
            'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS callsign
    FROM position_reports
    WHERE icao24 IS NOT NULL AND time_position IS NOT NULL
),
gaps AS (
    SELECT *, time_position - lag(time_position) OVER (PARTITION BY icao24, callsign ORDER BY time_position) AS gap_s
    FROM named
    WHERE length(callsign) BETWEEN 1 AND 8
),
numbered AS (
    SELECT *, count(*) FILTER (gap_s > 1200) OVER (PARTITION BY icao24, callsign ORDER BY time_position) AS flight_no
    FROM gaps
),
flights AS (
    SELECT icao24, callsign, min(time_position) AS start_ts, max(time_position) AS last_ts, count(*) AS points
    FROM numbered
    GROUP BY icao24, callsign, flight_no
)
SELECT * FROM flights AS own
WHERE EXISTS (
    FROM flights AS other
    WHERE other.icao24 = own.icao24 AND other.callsign <> own.callsign
        AND other.start_ts < own.last_ts AND own.start_ts < other.last_ts
)
