-- Each driver's overall average lap time for the serving table.
WITH stats AS (
    WITH valid AS (
        WITH archive AS (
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
            SELECT msg_key, string_split(msg_key, '_')[1] AS year,
                   string_split(msg_key, '_')[2] AS event,
                   string_split(msg_key, '_')[3] AS session_type,
                   CAST(i AS INTEGER) AS line_no,
                   arr[i] AS line
            FROM numbered
            WHERE NOT (i = len(arr) AND len(arr) > 1 AND arr[i] = '')
        ), parsed AS (
            SELECT year, event, session_type, line_no, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
            FROM archive WHERE NOT starts_with(line, 'Driver')
        ), typed AS (
            SELECT year, event, session_type, line_no, raw,
                   CASE WHEN regexp_matches(CASE WHEN length(raw[3]) >= 2 AND starts_with(raw[3], '"') AND ends_with(raw[3], '"') THEN replace(substr(raw[3], 2, length(raw[3]) - 2), '""', '"') ELSE raw[3] END, '^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])\s*$') THEN TRY_CAST(CASE WHEN length(raw[3]) >= 2 AND starts_with(raw[3], '"') AND ends_with(raw[3], '"') THEN replace(substr(raw[3], 2, length(raw[3]) - 2), '""', '"') ELSE raw[3] END AS DOUBLE) END AS lap_time
            FROM parsed WHERE len(raw) >= 6
        )
        SELECT year, event, session_type, line_no, CASE WHEN length(raw[1]) >= 2 AND starts_with(raw[1], '"') AND ends_with(raw[1], '"') THEN replace(substr(raw[1], 2, length(raw[1]) - 2), '""', '"') ELSE raw[1] END AS driver, lap_time,
               CASE WHEN CASE WHEN length(raw[6]) >= 2 AND starts_with(raw[6], '"') AND ends_with(raw[6], '"') THEN replace(substr(raw[6], 2, length(raw[6]) - 2), '""', '"') ELSE raw[6] END = '' THEN 'UNKNOWN' ELSE CASE WHEN length(raw[6]) >= 2 AND starts_with(raw[6], '"') AND ends_with(raw[6], '"') THEN replace(substr(raw[6], 2, length(raw[6]) - 2), '""', '"') ELSE raw[6] END END AS compound
        FROM typed
        WHERE lap_time IS NOT NULL AND NOT isnan(lap_time) AND NOT isinf(lap_time)
    ), g AS (
        SELECT driver, compound, GROUPING(compound) AS gc,
               SUM(CAST(round(lap_time * 1000000) AS HUGEINT)) AS s, COUNT(*) AS n, MIN(lap_time) AS fastest
        FROM valid GROUP BY GROUPING SETS ((driver, compound), (driver))
    )
    SELECT driver,
           CASE WHEN gc = 1 THEN 'ALL' ELSE compound END AS compound,
           gc = 1 AS is_total,
           CAST(sign(s) * ((abs(s) * 2 + n * 1000) // (n * 2000)) AS DOUBLE) / 1000 AS avg_lap_time,
           fastest AS fastest_lap_time,
           CAST(n AS BIGINT) AS lap_count
    FROM g
)
SELECT driver, CAST(avg_lap_time AS FLOAT) AS avg_lap_time FROM stats WHERE is_total
