-- Pit stops per session and car: their count and total time in ms (latest report per stop).
WITH pits AS (
    SELECT session_key, driver_number, lap_number,
           CAST(round(CAST(pit_duration AS DECIMAL(38,9)) * 1000) AS INTEGER) AS pit_time_ms
    FROM (SELECT *, row_number() OVER (PARTITION BY session_key, driver_number, lap_number
                                       ORDER BY polled_at DESC, record_seq DESC, pit_duration DESC) AS rn
          FROM pit_records WHERE pit_duration IS NOT NULL)
    WHERE rn = 1
)
SELECT session_key, driver_number, CAST(count(*) AS BIGINT) AS stops,
       CAST(sum(pit_time_ms) AS BIGINT) AS total_pit_time_ms
FROM pits GROUP BY session_key, driver_number
