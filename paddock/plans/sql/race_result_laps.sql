-- Race result sheet lines as one-lap rows in the lap sheet layout.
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
), lines AS (
    SELECT msg_key, arr, unnest(generate_series(1, len(arr))) AS i
    FROM (SELECT msg_key, string_split(payload, chr(10)) AS arr FROM cur
          WHERE string_split(payload, chr(10))[1] = 'driver,position,time')
), parsed AS (
    SELECT msg_key, CAST(i AS INTEGER) AS line_no,
           regexp_extract_all(',' || arr[i], ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
    FROM lines
    WHERE i > 1 AND arr[i] <> '' AND NOT (i = len(arr) AND len(arr) > 1 AND arr[i] = '')
      
), timed AS (
    SELECT msg_key, line_no, (CASE WHEN length(raw[1]) >= 2 AND starts_with(raw[1], '"') AND ends_with(raw[1], '"') THEN replace(substr(raw[1], 2, length(raw[1]) - 2), '""', '"') ELSE raw[1] END) AS "Driver", (CASE WHEN len(string_split((CASE WHEN length(raw[3]) >= 2 AND starts_with(raw[3], '"') AND ends_with(raw[3], '"') THEN replace(substr(raw[3], 2, length(raw[3]) - 2), '""', '"') ELSE raw[3] END), ':')) = 2
             AND (CASE WHEN regexp_matches(string_split((CASE WHEN length(raw[3]) >= 2 AND starts_with(raw[3], '"') AND ends_with(raw[3], '"') THEN replace(substr(raw[3], 2, length(raw[3]) - 2), '""', '"') ELSE raw[3] END), ':')[1], '^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])\s*$') THEN TRY_CAST(string_split((CASE WHEN length(raw[3]) >= 2 AND starts_with(raw[3], '"') AND ends_with(raw[3], '"') THEN replace(substr(raw[3], 2, length(raw[3]) - 2), '""', '"') ELSE raw[3] END), ':')[1] AS DOUBLE) END) IS NOT NULL
             AND (CASE WHEN regexp_matches(string_split((CASE WHEN length(raw[3]) >= 2 AND starts_with(raw[3], '"') AND ends_with(raw[3], '"') THEN replace(substr(raw[3], 2, length(raw[3]) - 2), '""', '"') ELSE raw[3] END), ':')[2], '^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])\s*$') THEN TRY_CAST(string_split((CASE WHEN length(raw[3]) >= 2 AND starts_with(raw[3], '"') AND ends_with(raw[3], '"') THEN replace(substr(raw[3], 2, length(raw[3]) - 2), '""', '"') ELSE raw[3] END), ':')[2] AS DOUBLE) END) IS NOT NULL
        THEN (CASE WHEN regexp_matches(string_split((CASE WHEN length(raw[3]) >= 2 AND starts_with(raw[3], '"') AND ends_with(raw[3], '"') THEN replace(substr(raw[3], 2, length(raw[3]) - 2), '""', '"') ELSE raw[3] END), ':')[1], '^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])\s*$') THEN TRY_CAST(string_split((CASE WHEN length(raw[3]) >= 2 AND starts_with(raw[3], '"') AND ends_with(raw[3], '"') THEN replace(substr(raw[3], 2, length(raw[3]) - 2), '""', '"') ELSE raw[3] END), ':')[1] AS DOUBLE) END) * 60.0 + (CASE WHEN regexp_matches(string_split((CASE WHEN length(raw[3]) >= 2 AND starts_with(raw[3], '"') AND ends_with(raw[3], '"') THEN replace(substr(raw[3], 2, length(raw[3]) - 2), '""', '"') ELSE raw[3] END), ':')[2], '^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])\s*$') THEN TRY_CAST(string_split((CASE WHEN length(raw[3]) >= 2 AND starts_with(raw[3], '"') AND ends_with(raw[3], '"') THEN replace(substr(raw[3], 2, length(raw[3]) - 2), '""', '"') ELSE raw[3] END), ':')[2] AS DOUBLE) END) END) AS "LapTimeSeconds", (CASE WHEN length(raw[2]) >= 2 AND starts_with(raw[2], '"') AND ends_with(raw[2], '"') THEN replace(substr(raw[2], 2, length(raw[2]) - 2), '""', '"') ELSE raw[2] END) AS "Position"
    FROM parsed
)
SELECT msg_key, line_no, "Driver", 1 AS "LapNumber", "LapTimeSeconds",
       CAST(NULL AS VARCHAR) AS "TrackStatus", "Position", CAST(NULL AS VARCHAR) AS "Compound",
       CAST(NULL AS DOUBLE) AS "TyreLife", CAST(NULL AS BOOLEAN) AS "FreshTyre"
FROM timed WHERE "LapTimeSeconds" IS NOT NULL
