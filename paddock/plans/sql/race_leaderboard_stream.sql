-- Last lap, position on it, best lap and latest poll of every car in every race.
WITH polls AS (
    SELECT * FROM lap_records
    WHERE session_key IN (SELECT session_key FROM race_sessions WHERE session_type = 'Race')
), cars AS (
    SELECT session_key, driver_number, max(lap_number) AS last_lap, min(lap_time_ms) FILTER (lap_time_ms > 0) AS best_lap_ms,
           timezone('UTC', max(polled_at)) AS last_polled_at
    FROM polls GROUP BY session_key, driver_number
), placed AS (
    SELECT session_key, driver_number, lap_number AS last_lap, position,
           row_number() OVER (PARTITION BY session_key, driver_number, lap_number ORDER BY polled_at DESC, position) AS rn
    FROM polls WHERE position IS NOT NULL
)
SELECT session_key, driver_number, last_lap, position, best_lap_ms, last_polled_at
FROM cars LEFT JOIN (FROM placed WHERE rn = 1) USING (session_key, driver_number, last_lap)
