-- Timely reports per watch box in windows of 900 s that start every 300 s.
WITH reports AS (SELECT DISTINCT * FROM position_reports)
SELECT box_id, floor(time_position / 300)::BIGINT * 300 - back AS window_start_ts, count(*) AS reports,
    count(DISTINCT icao24) AS aircraft, avg(velocity * 3.6e0) AS avg_kmh
FROM reports
JOIN watch_boxes ON latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_lon AND max_lon,
    unnest([0, 300, 600]) AS slides (back)
WHERE icao24 IS NOT NULL AND floor(epoch(received_at)) - time_position <= 3600
GROUP BY ALL
