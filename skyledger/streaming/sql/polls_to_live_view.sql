-- Per transponder polled in the home box: its first country and its last status.
WITH bodies AS (
    SELECT *,
        CASE WHEN status_code = 200 AND try(json_type(body)) = 'OBJECT' THEN body::JSON END AS document
    FROM api_polls
),
vectors AS (
    SELECT poll_id, (place - 1)::INT AS vector_index,
        CASE WHEN json_type(vector) = 'ARRAY' THEN json_array_length(vector)::INT END AS slot_count,
        vector ->> 0 AS icao24, vector ->> 1 AS callsign, vector ->> 2 AS origin_country,
        try_cast(vector ->> 5 AS DOUBLE) AS longitude, try_cast(vector ->> 6 AS DOUBLE) AS latitude,
        try_cast(vector ->> 7 AS DOUBLE) AS altitude, try_cast(vector ->> 9 AS DOUBLE) AS velocity,
        try_cast(vector ->> 10 AS DOUBLE) AS true_track, try_cast(vector ->> 3 AS BIGINT) AS time_position
    FROM bodies, unnest(json_extract(document, '$.states[*]')) WITH ORDINALITY AS states (vector, place)
),
published AS (
    SELECT *, row_number() OVER (ORDER BY poll_id, vector_index) AS seq
    FROM vectors
    WHERE latitude BETWEEN 45.8 AND 47.8 AND longitude BETWEEN 5.9 AND 10.5
),
stripped AS (
    SELECT *,
        regexp_replace(callsign, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS bare_callsign
    FROM published
),
storable AS (
    SELECT * REPLACE (CASE WHEN callsign <> '' THEN bare_callsign END AS callsign)
    FROM stripped
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND length(icao24) <= 24
        AND coalesce(length(bare_callsign), 0) <= 20 AND coalesce(length(origin_country), 0) <= 100
),
latest AS (
    SELECT icao24 AS transponder_hex,
        first_value(origin_country) OVER (PARTITION BY icao24 ORDER BY seq) AS origin_country,
        callsign, latitude AS current_lat, longitude AS current_lon, altitude AS altitude_meters,
        velocity * 3.6e0 AS velocity_kmh, true_track AS heading_deg, time_position AS last_contact_ts
    FROM storable
    QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY seq DESC) = 1
)
SELECT * REPLACE (nullif(callsign, '') AS callsign) FROM latest
