-- Each distinct timely position, with the copy that arrived first.
SELECT icao24, time_position, latitude, longitude, min(seq) AS seq
FROM position_reports
WHERE icao24 IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND floor(epoch(received_at)) - time_position <= 3600
GROUP BY ALL
