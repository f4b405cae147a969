-- Average finishing positions per driver and team over all races.
WITH races AS (
    SELECT DISTINCT session_key FROM race_sessions WHERE session_type = 'Race'
), finishes AS (
    SELECT session_key, driver_number, position FROM (
        SELECT *, row_number() OVER (PARTITION BY session_key, driver_number
                                     ORDER BY lap_number DESC, polled_at DESC, position) AS rn
        FROM lap_records WHERE position IS NOT NULL AND session_key IN (FROM races))
    WHERE rn = 1
), entries AS (
    SELECT session_key, driver_number, name_acronym, team_name FROM (
        SELECT *, row_number() OVER (PARTITION BY session_key, driver_number ORDER BY record_seq) AS rn
        FROM race_drivers)
    WHERE rn = 1
), placed AS (
    SELECT * FROM finishes JOIN entries USING (session_key, driver_number)
)
SELECT name_acronym AS driver_name, team_name AS constructor_name,
       (SELECT avg(position) FROM placed d WHERE d.name_acronym = p.name_acronym) AS driver_avg,
       (SELECT avg(position) FROM placed t WHERE t.team_name = p.team_name) AS constructor_avg, count(*) AS races
FROM placed p WHERE team_name IS NOT NULL GROUP BY name_acronym, team_name
