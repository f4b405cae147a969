-- The 2024 sessions of type Race.
WITH r AS (
    SELECT * FROM race_sessions WHERE year = 2024 AND session_type = 'Race'
), rec AS (
    SELECT session_key, meeting_key, session_name FROM (
        SELECT *, row_number() OVER (PARTITION BY session_key
            ORDER BY date_start IS NULL, date_start NULLS FIRST, meeting_key NULLS FIRST,
                     session_name NULLS FIRST) AS rn
        FROM r) WHERE rn = 1
), d AS (
    SELECT session_key, min(date_start) AS date_start FROM r GROUP BY session_key
)
SELECT rec.session_key, meeting_key, session_name, date_start
FROM rec JOIN d ON rec.session_key = d.session_key
