-- Each change of side between an aircraft's successive accepted reports, for every watch box.
WITH reports AS (SELECT DISTINCT * FROM position_reports),
accepted AS (
    SELECT * FROM reports
    WHERE icao24 IS NOT NULL AND time_position IS NOT NULL
        AND latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180
    WINDOW earlier AS (PARTITION BY icao24 ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(time_position > max(time_position) OVER earlier, true)
),
sides AS (
    SELECT seq, box_id, icao24, time_position,
        latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_lon AND max_lon AS inside
    FROM accepted, watch_boxes
)
SELECT seq, box_id, icao24, time_position, CASE WHEN inside THEN 'enter' ELSE 'leave' END AS crossing
FROM sides
QUALIFY inside <> lag(inside, 1, false) OVER (PARTITION BY icao24, box_id ORDER BY seq)
