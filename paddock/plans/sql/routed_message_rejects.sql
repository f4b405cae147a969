-- Messages that cannot be archived, with the reason.
SELECT topic, msg_partition, msg_offset, msg_key,
       CASE WHEN msg_key IS NULL THEN 'null key'
            WHEN payload IS NULL THEN 'null payload'
            ELSE 'bad key' END AS reason
FROM session_payloads
WHERE msg_key IS NULL OR payload IS NULL OR len(string_split(msg_key, '_')) <> 3
