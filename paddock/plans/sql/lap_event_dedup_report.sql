-- Lap ids that more than one lap poll reports.
WITH sessions AS (
    SELECT session_key, CAST(year AS VARCHAR) AS year FROM (
        SELECT *, row_number() OVER (PARTITION BY session_key
            ORDER BY date_start IS NULL, date_start NULLS FIRST, meeting_key NULLS FIRST, year NULLS FIRST,
                     session_type NULLS FIRST) AS rn
        FROM race_sessions)
    WHERE rn = 1 AND session_type = 'Race' AND meeting_key IN (SELECT meeting_key FROM race_meetings)
)
SELECT year || '_' || session_key || '_' || driver_number || '_' || lap_number AS id, count(*) AS poll_count,
       timezone('UTC', min(polled_at)) AS first_polled_at, timezone('UTC', max(polled_at)) AS last_polled_at
FROM lap_records JOIN sessions USING (session_key)
WHERE driver_number IN (SELECT driver_number FROM race_drivers)
GROUP BY year, session_key, driver_number, lap_number HAVING count(*) > 1
