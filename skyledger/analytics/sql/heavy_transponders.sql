-- The codes with at least 1% of a day's keyed rows.
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS arrival_date, icao24, count(*) AS rows_estimate,
    sum(count(*)) OVER (PARTITION BY arrival_date)::BIGINT AS day_rows
FROM position_reports
WHERE icao24 IS NOT NULL
GROUP BY arrival_date, icao24
QUALIFY rows_estimate * 100 >= day_rows
