-- Per half-degree cell, the steps within flights that start there and those that took over 360 s.
WITH senders AS (
    SELECT *, CASE WHEN icao24 = '000000' THEN translate(
        regexp_replace(coalesce(callsign, ''), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
        'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') END AS sender
    FROM position_reports
),
points AS (
    SELECT * FROM senders
    WHERE icao24 IS NOT NULL AND (sender IS NULL OR length(sender) BETWEEN 1 AND 8) AND time_position IS NOT NULL
        AND latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY icao24, sender, time_position ORDER BY seq) = 1
),
moves AS (
    SELECT *, lead(time_position) OVER (PARTITION BY icao24, sender ORDER BY time_position) - time_position AS step_s
    FROM points
)
SELECT floor(latitude * 2)::INTEGER AS lat_cell, floor(longitude * 2)::INTEGER AS lon_cell,
    count(*) AS steps, count(*) FILTER (step_s > 360) AS holes, holes / steps AS hole_share,
    coalesce(sum(step_s) FILTER (step_s > 360), 0)::BIGINT AS unseen_s
FROM moves
WHERE step_s <= 1200
GROUP BY lat_cell, lon_cell
