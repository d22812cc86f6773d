-- The stored dimension, followed by the unseen transponders in first-seen order.
WITH unseen AS (
    SELECT * FROM position_reports ANTI JOIN dim_aircrafts ON icao24 = transponder_hex
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
        AND length(icao24) <= 24 AND coalesce(length(origin_country), 0) <= 100
    QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY seq) = 1
)
SELECT *, false AS is_new FROM dim_aircrafts
UNION ALL
SELECT (SELECT coalesce(max(aircraft_id), 0) FROM dim_aircrafts) + row_number() OVER (ORDER BY seq),
    icao24, origin_country, TIMESTAMP '2024-05-13 12:00:00', true
FROM unseen
