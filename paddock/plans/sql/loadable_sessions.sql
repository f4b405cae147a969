-- Sessions dated no later than 2024-12-01, not tests, with at least one lap.
WITH m AS (
    SELECT meeting_key, bool_or((coalesce(lower(meeting_name) LIKE '%pre-season%' OR lower(meeting_name) LIKE '%test%', false))) AS is_test
    FROM race_meetings GROUP BY meeting_key
), s AS (
    SELECT session_key, meeting_key, CASE WHEN regexp_matches(date_start, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$')
          THEN TRY_CAST(CASE WHEN regexp_matches(date_start, '(Z|[+-]\d{2}(:?\d{2})?)$') THEN date_start ELSE date_start || 'Z' END AS TIMESTAMPTZ) END AS ts FROM race_sessions
), agg AS (
    SELECT s.session_key, min(ts) AS started_at,
           bool_or(coalesce(ts <= TIMESTAMPTZ '2024-12-01 00:00:00+00', false)) AS due,
           bool_or(coalesce(m.is_test, false)) AS is_test
    FROM s LEFT JOIN m ON s.meeting_key = m.meeting_key
    GROUP BY s.session_key
)
SELECT session_key, timezone('UTC', started_at) AS started_at FROM agg
WHERE due AND NOT is_test AND session_key IN (SELECT session_key FROM lap_records)
