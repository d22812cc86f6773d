-- The dense cells, each with the lowest cell that can be reached from it through touching dense cells.
WITH RECURSIVE cells AS (
    SELECT floor(latitude * 8)::INT AS lat_cell, floor(longitude * 8)::INT AS lon_cell,
        count(DISTINCT seq) AS reports
    FROM position_reports
    WHERE latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
),
dense AS (
    SELECT *, [lat_cell, lon_cell] AS cell FROM cells
    QUALIFY reports * count(*) OVER () >= 2 * sum(reports) OVER ()
),
touching AS MATERIALIZED (
    SELECT a.cell, b.cell AS neighbour
    FROM dense AS a JOIN dense AS b ON abs(a.lat_cell - b.lat_cell) <= 1 AND abs(a.lon_cell - b.lon_cell) <= 1
),
reached (origin, cell) AS (
    SELECT cell, cell FROM touching GROUP BY cell HAVING cell = min(neighbour)
    UNION
    SELECT origin, neighbour FROM reached JOIN touching USING (cell)
),
hotspots AS (SELECT cell, min(origin) AS hotspot FROM reached GROUP BY cell)
SELECT lat_cell, lon_cell, reports, hotspot[1] AS hotspot_lat_cell, hotspot[2] AS hotspot_lon_cell,
    count(*) OVER (PARTITION BY hotspot) AS hotspot_cells,
    sum(reports) OVER (PARTITION BY hotspot)::BIGINT AS hotspot_reports
FROM dense JOIN hotspots USING (cell)
