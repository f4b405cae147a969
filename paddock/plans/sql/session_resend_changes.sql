-- Lines that each resend of a session sheet added or removed.
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY published_at, msg_partition, msg_offset, topic) AS rn
    FROM session_payloads
    WHERE msg_key IS NOT NULL AND payload IS NOT NULL AND len(string_split(msg_key, '_')) = 3
), counted AS (
    SELECT msg_key, rn, line, count(*) AS n FROM (
        SELECT msg_key, rn, unnest(string_split(CASE WHEN payload LIKE '%' || chr(10) THEN payload[:-2] ELSE payload END,
                                                chr(10))) AS line
        FROM ordered)
    GROUP BY ALL
), changes AS (
    SELECT msg_key, rn, line, sum(n) AS change FROM (
        SELECT msg_key, rn, line, n FROM counted
        UNION ALL
        SELECT msg_key, rn + 1, line, -n FROM counted)
    GROUP BY ALL HAVING sum(n) <> 0
)
SELECT topic, msg_partition, msg_offset, msg_key, timezone('UTC', published_at) AS published_at, line,
       CAST(change AS BIGINT) AS change
FROM changes JOIN ordered USING (msg_key, rn) WHERE rn > 1
