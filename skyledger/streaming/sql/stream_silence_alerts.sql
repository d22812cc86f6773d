-- The timely reports that are followed by more than 1200 s of silence while the feed goes on.
WITH timely AS (
    SELECT * FROM position_reports
    WHERE icao24 IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
        AND floor(epoch(received_at)) - time_position <= 3600
    QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY seq) = 1
)
SELECT icao24, time_position AS last_contact_ts, latitude, longitude, altitude
FROM timely
WINDOW track AS (PARTITION BY icao24 ORDER BY time_position)
QUALIFY coalesce(lead(time_position) OVER track, max(time_position) OVER ()) - time_position > 1200
