-- Each report of a registered transponder, with its aircraft's id and country.
WITH registered AS (
    SELECT * FROM dim_aircrafts
    WHERE transponder_hex IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transponder_hex ORDER BY aircraft_id) = 1
)
SELECT DISTINCT seq, icao24, time_position, aircraft_id, registered.origin_country AS registered_country
FROM position_reports JOIN registered ON icao24 = transponder_hex
