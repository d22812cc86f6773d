-- Reports per web map tile, with each zoom level worked out on its own.
WITH reports AS (SELECT DISTINCT * FROM position_reports)
SELECT zoom, least(floor((longitude + 180) / 360 * 2 ^ zoom), 2 ^ zoom - 1)::INT AS tile_x,
    floor((1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2 * 2 ^ zoom)::INT AS tile_y,
    count(*) AS reports, count(DISTINCT icao24) AS aircraft, avg(altitude) AS avg_altitude
FROM reports, unnest([4, 7, 10]) AS levels (zoom)
WHERE latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 85 AND abs(longitude) <= 180
GROUP BY ALL
