-- Lap sheet lines typed into the eight historical lap columns.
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
          WHERE string_split(payload, chr(10))[1] = 'Driver,LapNumber,LapTimeSeconds,TrackStatus,Position,Compound,TyreLife,FreshTyre')
), parsed AS (
    SELECT msg_key, CAST(i AS INTEGER) AS line_no,
           regexp_extract_all(',' || arr[i], ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
    FROM lines
    WHERE i > 1 AND arr[i] <> '' AND NOT (i = len(arr) AND len(arr) > 1 AND arr[i] = '')
      AND NOT starts_with(arr[i], 'Driver')
)
SELECT string_split(msg_key, '_')[1] AS year, string_split(msg_key, '_')[2] AS event,
       string_split(msg_key, '_')[3] AS session_type, line_no,
       nullif((CASE WHEN length(raw[1]) >= 2 AND starts_with(raw[1], '"') AND ends_with(raw[1], '"') THEN replace(substr(raw[1], 2, length(raw[1]) - 2), '""', '"') ELSE raw[1] END), '') AS "Driver", (CASE WHEN regexp_matches((CASE WHEN length(raw[2]) >= 2 AND starts_with(raw[2], '"') AND ends_with(raw[2], '"') THEN replace(substr(raw[2], 2, length(raw[2]) - 2), '""', '"') ELSE raw[2] END), '^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])\s*$') THEN TRY_CAST((CASE WHEN length(raw[2]) >= 2 AND starts_with(raw[2], '"') AND ends_with(raw[2], '"') THEN replace(substr(raw[2], 2, length(raw[2]) - 2), '""', '"') ELSE raw[2] END) AS DOUBLE) END) AS "LapNumber", (CASE WHEN regexp_matches((CASE WHEN length(raw[3]) >= 2 AND starts_with(raw[3], '"') AND ends_with(raw[3], '"') THEN replace(substr(raw[3], 2, length(raw[3]) - 2), '""', '"') ELSE raw[3] END), '^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])\s*$') THEN TRY_CAST((CASE WHEN length(raw[3]) >= 2 AND starts_with(raw[3], '"') AND ends_with(raw[3], '"') THEN replace(substr(raw[3], 2, length(raw[3]) - 2), '""', '"') ELSE raw[3] END) AS DOUBLE) END) AS "LapTimeSeconds",
       nullif((CASE WHEN length(raw[4]) >= 2 AND starts_with(raw[4], '"') AND ends_with(raw[4], '"') THEN replace(substr(raw[4], 2, length(raw[4]) - 2), '""', '"') ELSE raw[4] END), '') AS "TrackStatus", (CASE WHEN regexp_matches((CASE WHEN length(raw[5]) >= 2 AND starts_with(raw[5], '"') AND ends_with(raw[5], '"') THEN replace(substr(raw[5], 2, length(raw[5]) - 2), '""', '"') ELSE raw[5] END), '^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])\s*$') THEN TRY_CAST((CASE WHEN length(raw[5]) >= 2 AND starts_with(raw[5], '"') AND ends_with(raw[5], '"') THEN replace(substr(raw[5], 2, length(raw[5]) - 2), '""', '"') ELSE raw[5] END) AS DOUBLE) END) AS "Position", nullif((CASE WHEN length(raw[6]) >= 2 AND starts_with(raw[6], '"') AND ends_with(raw[6], '"') THEN replace(substr(raw[6], 2, length(raw[6]) - 2), '""', '"') ELSE raw[6] END), '') AS "Compound",
       (CASE WHEN regexp_matches((CASE WHEN length(raw[7]) >= 2 AND starts_with(raw[7], '"') AND ends_with(raw[7], '"') THEN replace(substr(raw[7], 2, length(raw[7]) - 2), '""', '"') ELSE raw[7] END), '^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])\s*$') THEN TRY_CAST((CASE WHEN length(raw[7]) >= 2 AND starts_with(raw[7], '"') AND ends_with(raw[7], '"') THEN replace(substr(raw[7], 2, length(raw[7]) - 2), '""', '"') ELSE raw[7] END) AS DOUBLE) END) AS "TyreLife",
       CASE WHEN (CASE WHEN length(raw[8]) >= 2 AND starts_with(raw[8], '"') AND ends_with(raw[8], '"') THEN replace(substr(raw[8], 2, length(raw[8]) - 2), '""', '"') ELSE raw[8] END) = 'True' THEN TRUE WHEN (CASE WHEN length(raw[8]) >= 2 AND starts_with(raw[8], '"') AND ends_with(raw[8], '"') THEN replace(substr(raw[8], 2, length(raw[8]) - 2), '""', '"') ELSE raw[8] END) = 'False' THEN FALSE END AS "FreshTyre"
FROM parsed
