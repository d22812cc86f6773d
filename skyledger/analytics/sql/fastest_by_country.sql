-- The three aircraft with the fastest plausible report of each day and country.
WITH best AS (
    SELECT *, (received_at AT TIME ZONE 'UTC')::DATE AS arrival_date
    FROM position_reports
    WHERE icao24 IS NOT NULL AND origin_country IS NOT NULL AND velocity BETWEEN 0 AND 400
    QUALIFY row_number() OVER (
        PARTITION BY arrival_date, origin_country, icao24 ORDER BY velocity DESC, seq
    ) = 1
)
SELECT arrival_date, origin_country,
    row_number() OVER (PARTITION BY arrival_date, origin_country ORDER BY velocity DESC, seq)::INT
        AS speed_rank,
    icao24, seq, altitude, velocity * 3.6e0 AS velocity_kmh
FROM best
QUALIFY speed_rank <= 3
