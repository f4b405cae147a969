-- Replay gaps between consecutive posts of the same UTC day, clamped to [0.1, 5.0].
WITH d AS (
    SELECT try_strptime(date, '%Y-%m-%d %H:%M:%S') AS ts FROM fan_posts
), w AS (
    SELECT ts, lag(ts) OVER (PARTITION BY CAST(ts AS DATE) ORDER BY ts) AS prev
    FROM d WHERE ts IS NOT NULL
)
SELECT ts AS date,
       CASE WHEN prev IS NULL THEN NULL
            ELSE least(greatest((epoch_us(ts) - epoch_us(prev)) / 1000000.0, 0.1), 5.0) END AS delay_s
FROM w
