-- Each past event of each season 2018-2024 crossed with qualifying and race.
WITH pe AS (
    SELECT * FROM (
    SELECT year, "EventName",
           CAST(timezone('UTC', coalesce("EventDate", "Session5Date", "Session4Date", "Session3Date")) AS DATE) AS event_date
    FROM event_schedule
    WHERE NOT (coalesce(lower("EventName") LIKE '%pre-season%' OR lower("EventName") LIKE '%test%', false))) d
    WHERE event_date IS NULL OR event_date <= DATE '2024-12-01'
), plan AS (
    SELECT DISTINCT year, "EventName", t.session_type,
           CAST(year AS VARCHAR) || '_' || "EventName" || '_' || t.session_type AS msg_key
    FROM pe CROSS JOIN (VALUES ('Q'), ('R')) AS t(session_type)
    WHERE year BETWEEN 2018 AND 2024
)
SELECT year, "EventName", session_type, msg_key FROM plan
