-- The raw session messages as text with their topic position.
SELECT msg_key AS key, payload AS value, topic, msg_partition AS partition, msg_offset AS "offset"
FROM session_payloads
