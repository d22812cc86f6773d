-- The registered aircraft whose country is not the one that most of their reports name.
WITH mentions AS (
    SELECT icao24, origin_country AS usual_country, count(DISTINCT seq) AS usual_reports, min(seq) AS first_seq
    FROM position_reports
    WHERE icao24 IS NOT NULL AND origin_country IS NOT NULL
    GROUP BY ALL
),
habits AS (
    SELECT *, sum(usual_reports) OVER (PARTITION BY icao24)::BIGINT AS reports,
        count(*) OVER (PARTITION BY icao24) AS countries
    FROM mentions
    QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY usual_reports DESC, first_seq) = 1
)
SELECT aircraft_id, transponder_hex, origin_country AS registered_country, usual_country, usual_reports,
    reports, countries
FROM dim_aircrafts JOIN habits ON transponder_hex = icao24
WHERE origin_country IS DISTINCT FROM usual_country
