-- Rows per 180 s of arrival: all, with a position, and with a transponder too.
SELECT floor(epoch(received_at) / 180)::BIGINT AS batch_no, count(*) AS arrived,
    count(*) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL) AS received,
    count(icao24) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL) AS "stored",
    count(DISTINCT icao24) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL) AS aircraft
FROM position_reports
GROUP BY ALL
