-- Per aircraft, the reports that were older than one that had arrived before them.
WITH reports AS (SELECT DISTINCT * FROM position_reports),
setbacks AS (
    SELECT *, max(time_position) OVER (PARTITION BY icao24 ORDER BY seq) - time_position AS setback
    FROM reports
    WHERE time_position > 0 AND icao24 IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT icao24, count(*) AS reports, count(*) FILTER (setback > 0) AS out_of_order,
    max(setback) AS max_setback_s, max(time_position) AS newest_ts, arg_max(setback, seq) > 0 AS ends_stale
FROM setbacks
GROUP BY icao24
