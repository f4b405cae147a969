-- Lines of the current sheet of every routable session key.
WITH routable AS (
    SELECT * FROM session_payloads
    WHERE msg_key IS NOT NULL AND payload IS NOT NULL
      AND len(string_split(msg_key, '_')) = 3
), cur AS (
    SELECT msg_key, payload FROM (
        SELECT msg_key, payload,
               row_number() OVER (PARTITION BY msg_key
                                  ORDER BY published_at DESC, msg_partition DESC,
                                           msg_offset DESC, topic DESC) AS rn
        FROM routable)
    WHERE rn = 1
), pieces AS (
    SELECT msg_key, string_split(payload, chr(10)) AS arr FROM cur
), numbered AS (
    SELECT msg_key, arr, unnest(generate_series(1, len(arr))) AS i FROM pieces
)
SELECT string_split(msg_key, '_')[1] AS year,
       string_split(msg_key, '_')[2] AS event,
       string_split(msg_key, '_')[3] AS session_type,
       CAST(i AS INTEGER) AS line_no,
       arr[i] AS line
FROM numbered
WHERE NOT (i = len(arr) AND len(arr) > 1 AND arr[i] = '')
