-- Planned against landed sessions per season, and overall (year null).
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
), landed AS (
    SELECT DISTINCT msg_key FROM session_payloads
    WHERE msg_key IS NOT NULL AND payload IS NOT NULL AND len(string_split(msg_key, '_')) = 3
)
SELECT p.year, COUNT(*) AS planned, COUNT(l.msg_key) AS landed,
       COUNT(*) - COUNT(l.msg_key) AS missing
FROM plan p LEFT JOIN landed l ON p.msg_key = l.msg_key
GROUP BY ROLLUP (p.year)
