-- Archive file location of each distinct routable session key.
SELECT DISTINCT msg_key,
       string_split(msg_key, '_')[1] AS year,
       string_split(msg_key, '_')[2] AS event,
       string_split(msg_key, '_')[3] AS session_type,
       '/racing/historical/' || string_split(msg_key, '_')[1] || '/' ||
       string_split(msg_key, '_')[2] || '/' || string_split(msg_key, '_')[3] || '.csv' AS path
FROM session_payloads
WHERE msg_key IS NOT NULL AND payload IS NOT NULL AND len(string_split(msg_key, '_')) = 3
