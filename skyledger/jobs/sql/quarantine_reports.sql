-- Every reason for which each report is rejected.
WITH reports AS (SELECT DISTINCT * FROM position_reports),
stripped AS (
    SELECT *,
        regexp_replace(callsign, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS bare_callsign
    FROM reports
)
SELECT seq, reason, received_at, text_length::INT AS text_length
FROM stripped, LATERAL (
    VALUES
        ('null_position', latitude IS NULL OR longitude IS NULL, NULL),
        ('zero_position', latitude = 0 OR longitude = 0, NULL),
        ('null_key', icao24 IS NULL, NULL),
        ('key_too_long', length(icao24) > 24, length(icao24)),
        ('country_too_long', length(origin_country) > 100, length(origin_country)),
        ('callsign_too_long', length(bare_callsign) > 20, length(bare_callsign))
) AS checks (reason, applies, text_length)
WHERE applies
