-- Per transponder in the home box: its first country and its last arrived report.
WITH reports AS (SELECT DISTINCT * FROM position_reports),
stripped AS (
    SELECT *,
        regexp_replace(callsign, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS bare_callsign
    FROM reports
)
SELECT icao24, count(*) OVER arrivals AS reports, min(seq) OVER arrivals AS first_seq, seq AS last_seq,
    first_value(origin_country) OVER arrivals AS origin_country, nullif(bare_callsign, '') AS callsign,
    latitude, longitude, altitude, velocity * 3.6e0 AS velocity_kmh, true_track, time_position
FROM stripped
WHERE icao24 IS NOT NULL AND latitude BETWEEN 45.8 AND 47.8 AND longitude BETWEEN 5.9 AND 10.5
WINDOW arrivals AS (PARTITION BY icao24 ORDER BY seq)
QUALIFY lead(seq) OVER arrivals IS NULL
