-- Each transponder's id and country in the stored and in the dumped dimension.
WITH sides AS (
    SELECT * FROM (
        SELECT 'stored' AS side, * FROM dim_aircrafts UNION ALL SELECT 'staged', * FROM staged_aircrafts
    )
    WHERE transponder_hex IS NOT NULL AND aircraft_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY side, transponder_hex ORDER BY aircraft_id, origin_country NULLS LAST
    ) = 1
)
SELECT transponder_hex, here.aircraft_id AS stored_id, here.origin_country AS stored_country,
    there.aircraft_id AS staged_id, there.origin_country AS staged_country,
    CASE
        WHEN staged_id IS NULL THEN 'only_stored'
        WHEN stored_id IS NULL THEN 'only_staged'
        WHEN stored_country IS NOT DISTINCT FROM staged_country THEN 'same'
        ELSE 'country_differs'
    END AS verdict
FROM (SELECT * FROM sides WHERE side = 'stored') AS here
FULL JOIN (SELECT * FROM sides WHERE side = 'staged') AS there USING (transponder_hex)
