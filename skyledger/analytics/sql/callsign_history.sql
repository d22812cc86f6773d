-- Each aircraft's runs of equal call signs.
WITH reports AS (SELECT DISTINCT * FROM position_reports),
stripped AS (
    SELECT *,
        regexp_replace(callsign, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS bare_callsign
    FROM reports
),
changes AS (
    SELECT *, lag(bare_callsign) OVER (PARTITION BY icao24 ORDER BY time_position, seq) AS previous_callsign
    FROM stripped
    WHERE icao24 IS NOT NULL AND time_position > 0 AND bare_callsign <> ''
),
numbered AS (
    SELECT *,
        count(*) FILTER (bare_callsign IS DISTINCT FROM previous_callsign)
            OVER (PARTITION BY icao24 ORDER BY time_position, seq) AS version_no
    FROM changes
)
SELECT icao24, version_no, bare_callsign AS callsign, count(*) AS reports, min(time_position) AS valid_from_ts,
    lead(min(time_position)) OVER (PARTITION BY icao24 ORDER BY version_no) AS valid_to_ts
FROM numbered
GROUP BY icao24, version_no, bare_callsign
