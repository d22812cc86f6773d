-- Reports and speeds by 1000 m band and compass direction.
WITH speeds AS (
    SELECT DISTINCT seq, floor(altitude / 1000)::BIGINT * 1000 AS band_m, velocity * 3.6e0 AS kmh,
        CASE
            WHEN true_track >= 45 AND true_track < 135 THEN 'E'
            WHEN true_track >= 135 AND true_track < 225 THEN 'S'
            WHEN true_track >= 225 AND true_track < 315 THEN 'W'
            ELSE 'N'
        END AS direction
    FROM position_reports
    WHERE isfinite(altitude) AND isfinite(velocity) AND true_track BETWEEN 0 AND 360
)
SELECT band_m, direction, count(*) AS reports,
    count(*) / sum(count(*)) OVER (PARTITION BY band_m) AS band_share,
    avg(kmh) AS avg_kmh, median(kmh) AS median_kmh, max(kmh) AS max_kmh
FROM speeds
GROUP BY band_m, direction
