-- Distinct driver and constructor pairs of the lap events.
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
), a AS (
    SELECT alias, min(id) AS circuit_id FROM (
        SELECT id, nullif(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), '') AS alias
        FROM circuits, unnest([circuit_short_name, location, circuit_name]) AS t(x))
    WHERE alias IS NOT NULL GROUP BY alias
), mm AS (
    SELECT m.*, a.circuit_id FROM m LEFT JOIN a ON nullif(lower(regexp_replace(m.circuit_short_name, '^\s+|\s+$', '', 'g')), '') = a.alias
), mc AS (
    SELECT mm.meeting_key,
           (circuit_latitude IS NULL OR circuit_longitude IS NULL OR circuit_altitude IS NULL)
               AND mm.circuit_id IS NOT NULL AS filled,
           c.lat, c.lon, c.alt, circuit_latitude, circuit_longitude, circuit_altitude
    FROM mm LEFT JOIN circuits c ON mm.circuit_id = c.id
), coords AS (
    SELECT meeting_key,
           CASE WHEN filled THEN lat ELSE circuit_latitude END AS latitude,
           CASE WHEN filled THEN lon ELSE circuit_longitude END AS longitude,
           CASE WHEN filled THEN alt ELSE circuit_altitude END AS altitude,
           filled
    FROM mc
), roster AS (
    SELECT driver_number, name_acronym, team_name, full_name, session_key FROM (
        SELECT *, row_number() OVER (PARTITION BY driver_number ORDER BY record_seq) AS rn
        FROM race_drivers) WHERE rn = 1
), pits AS (
    SELECT session_key, driver_number, lap_number,
           CAST(round(CAST(pit_duration AS DECIMAL(38,9)) * 1000) AS INTEGER) AS pit_time_ms
    FROM (SELECT *, row_number() OVER (PARTITION BY session_key, driver_number, lap_number
                                       ORDER BY polled_at DESC, record_seq DESC, pit_duration DESC) AS rn
          FROM pit_records WHERE pit_duration IS NOT NULL)
    WHERE rn = 1
), events AS (
    SELECT CAST(sm.year AS VARCHAR) || '_' || CAST(l.session_key AS VARCHAR) || '_' ||
               CAST(l.driver_number AS VARCHAR) || '_' || CAST(l.lap_number AS VARCHAR) AS id,
           sm.circuit_short_name || '_' || CAST(sm.year AS VARCHAR) AS race,
           sm.date_start AS date, sm.circuit_short_name AS circuit,
           coords.latitude, coords.longitude, coords.altitude,
           roster.name_acronym AS driver, l.driver_number AS "carNumber",
           roster.team_name AS constructor, l.lap_number AS "lapNumber",
           CAST(coalesce(l.position, -1) AS INTEGER) AS "lapPosition",
           CAST(CASE WHEN l.pit_out_time IS NOT NULL AND l.pit_out_time <> '' THEN 1 ELSE 0 END AS INTEGER) AS "pitStop",
           CAST(coalesce(l.stint, 1) AS INTEGER) AS "pitCount",
           CAST(coalesce(pits.pit_time_ms, 0) AS INTEGER) AS "pitTime_ms",
           CAST(coalesce(l.lap_time_ms, 0) AS INTEGER) AS "lapTime_ms"
    FROM lap_records l
    JOIN sm ON l.session_key = sm.session_key AND sm.session_type = 'Race'
    JOIN roster ON l.driver_number = roster.driver_number
    LEFT JOIN coords ON sm.meeting_key = coords.meeting_key
    LEFT JOIN pits ON l.session_key = pits.session_key AND l.driver_number = pits.driver_number
                  AND l.lap_number = pits.lap_number
)
SELECT DISTINCT driver, constructor FROM events
