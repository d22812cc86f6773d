-- Each report with every watch box that holds it.
SELECT DISTINCT box_id, box_name, seq, icao24, latitude, longitude
FROM position_reports
JOIN watch_boxes ON latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_lon AND max_lon
