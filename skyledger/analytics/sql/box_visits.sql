-- The runs of consecutive track points inside each watch box.
WITH points AS (
    SELECT * FROM position_reports
    WHERE icao24 IS NOT NULL AND time_position IS NOT NULL
        AND latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY seq) = 1
),
numbered AS (
    SELECT *, row_number() OVER track AS point_no,
        coalesce(time_position - lag(time_position) OVER track > 1200, true) AS after_silence,
        coalesce(lead(time_position) OVER track - time_position > 1200, true) AS before_silence
    FROM points
    WINDOW track AS (PARTITION BY icao24 ORDER BY time_position)
),
inside AS (
    SELECT *, point_no - row_number() OVER stay + count(*) FILTER (after_silence) OVER stay AS visit
    FROM numbered JOIN watch_boxes ON latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_lon AND max_lon
    WINDOW stay AS (PARTITION BY box_id, icao24 ORDER BY time_position)
)
SELECT box_id, icao24, min(time_position) AS entered_ts, max(time_position) AS last_ts, count(*) AS points,
    CASE WHEN arg_max(before_silence, time_position) THEN 'lost' ELSE 'left' END AS ending
FROM inside
GROUP BY box_id, icao24, visit
