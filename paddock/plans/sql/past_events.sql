-- Calendar events that are over (or undated) and are not tests.
WITH dated AS (
    SELECT year, "EventName",
           CAST(timezone('UTC', coalesce("EventDate", "Session5Date", "Session4Date", "Session3Date")) AS DATE) AS event_date
    FROM event_schedule
    WHERE NOT (coalesce(lower("EventName") LIKE '%pre-season%' OR lower("EventName") LIKE '%test%', false))
)
SELECT * FROM dated WHERE event_date IS NULL OR event_date <= DATE '2024-12-01'
