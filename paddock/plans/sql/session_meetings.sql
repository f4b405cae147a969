-- Each session with its first-landed meeting record.
WITH m AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY meeting_key ORDER BY record_seq) AS rn
        FROM race_meetings) WHERE rn = 1
), s AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY session_key
            ORDER BY date_start IS NULL, date_start NULLS FIRST, meeting_key NULLS FIRST,
                     year NULLS FIRST, session_type NULLS FIRST, session_name NULLS FIRST,
                     date_end NULLS FIRST, circuit_short_name NULLS FIRST, location NULLS FIRST) AS rn
        FROM race_sessions) WHERE rn = 1
), sm AS (
    SELECT s.session_key, s.meeting_key, s.year, s.session_type, s.session_name, s.date_start,
           m.circuit_short_name, m.meeting_name, m.circuit_latitude AS latitude,
           m.circuit_longitude AS longitude, m.circuit_altitude AS altitude
    FROM s JOIN m ON s.meeting_key = m.meeting_key
)
SELECT * FROM sm
