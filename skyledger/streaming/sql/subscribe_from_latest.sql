-- Every message that arrived at or after the subscription.
SELECT seq, received_at, octet_length(payload)::INT AS payload_bytes
FROM topic_messages
WHERE received_at >= TIMESTAMPTZ '2024-05-08 00:00:00+00'
