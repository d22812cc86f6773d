-- Active, new and returning aircraft by day, and the size of the known fleet.
WITH sightings AS (
    SELECT DISTINCT icao24, (received_at AT TIME ZONE 'UTC')::DATE AS arrival_date
    FROM position_reports
    WHERE icao24 IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
marked AS (
    SELECT arrival_date, lag(arrival_date) OVER (PARTITION BY icao24 ORDER BY arrival_date) AS last_seen,
        EXISTS (SELECT 1 FROM dim_aircrafts WHERE transponder_hex = icao24) AS registered
    FROM sightings
),
daily AS (
    SELECT arrival_date, count(*) AS active,
        count(*) FILTER (last_seen IS NULL AND NOT registered) AS first_seen,
        count(*) FILTER (last_seen = arrival_date - 1) AS returned
    FROM marked
    GROUP BY arrival_date
)
SELECT *,
    (SELECT count(DISTINCT transponder_hex) FROM dim_aircrafts)
        + sum(first_seen) OVER (ORDER BY arrival_date)::BIGINT AS fleet_size
FROM daily
