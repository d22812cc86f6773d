-- The flights of the storable reports, with ids made from transponder and start.
WITH RECURSIVE reports AS (SELECT DISTINCT * FROM position_reports),
stripped AS (
    SELECT *,
        regexp_replace(callsign, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS bare_callsign
    FROM reports
),
storable AS (
    SELECT * REPLACE (CASE WHEN callsign <> '' THEN bare_callsign END AS callsign)
    FROM stripped
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND length(icao24) <= 24
        AND coalesce(length(bare_callsign), 0) <= 20 AND coalesce(length(origin_country), 0) <= 100
),
used AS (SELECT * FROM storable WHERE time_position IS NOT NULL),
gaps AS (
    SELECT *, time_position - lag(time_position) OVER (PARTITION BY icao24 ORDER BY time_position, seq) AS gap_s
    FROM used
),
seconds AS (SELECT DISTINCT icao24, time_position FROM used),
hops AS MATERIALIZED (
    SELECT here.icao24, here.time_position, there.time_position AS next_ts
    FROM seconds AS here
    ASOF JOIN seconds AS there ON here.icao24 = there.icao24 AND here.time_position + 300 <= there.time_position
),
kept (icao24, time_position) AS (
    SELECT icao24, time_position FROM gaps WHERE gap_s IS NULL OR gap_s > 1200
    UNION
    SELECT icao24, next_ts FROM kept JOIN hops USING (icao24, time_position)
),
labelled AS (
    SELECT gaps.*, kept.icao24 IS NOT NULL AND gap_s IS DISTINCT FROM 0 AS is_waypoint,
        count(*) FILTER (gap_s IS NULL OR gap_s > 1200)
            OVER (PARTITION BY icao24 ORDER BY time_position, seq) AS flight_no
    FROM gaps LEFT JOIN kept USING (icao24, time_position)
),
flights AS (
    SELECT icao24, min(time_position) AS start_ts, max(time_position) AS last_ts,
        first(callsign ORDER BY time_position, seq) FILTER (callsign <> '') AS callsign,
        count(*) AS reports, count(*) FILTER (is_waypoint) AS waypoints,
        max(time_position) FILTER (is_waypoint) AS last_waypoint_ts
    FROM labelled
    GROUP BY icao24, flight_no
),
ids AS (
    SELECT transponder_hex AS icao24, min(aircraft_id) AS aircraft_ref_id FROM dim_aircrafts GROUP BY ALL
    UNION ALL
    SELECT icao24,
        (SELECT coalesce(max(aircraft_id), 0) FROM dim_aircrafts) + row_number() OVER (ORDER BY min(seq))
    FROM used ANTI JOIN dim_aircrafts ON icao24 = transponder_hex
    GROUP BY icao24
)
SELECT
    regexp_replace(md5(icao24 || '/' || start_ts), '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5')
        AS session_uuid,
    aircraft_ref_id, icao24, start_ts, last_ts, max(last_ts) OVER () - last_ts <= 1200 AS is_open,
    callsign, reports, waypoints, last_waypoint_ts
FROM flights JOIN ids USING (icao24)
