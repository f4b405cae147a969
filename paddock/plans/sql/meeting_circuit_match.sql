-- Each meeting's first-landed circuit name matched to a circuit id by alias.
WITH m AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY meeting_key ORDER BY record_seq) AS rn
        FROM race_meetings) WHERE rn = 1
), a AS (
    SELECT alias, min(id) AS circuit_id FROM (
        SELECT id, nullif(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), '') AS alias
        FROM circuits, unnest([circuit_short_name, location, circuit_name]) AS t(x))
    WHERE alias IS NOT NULL GROUP BY alias
), mm AS (
    SELECT m.*, a.circuit_id FROM m LEFT JOIN a ON nullif(lower(regexp_replace(m.circuit_short_name, '^\s+|\s+$', '', 'g')), '') = a.alias
)
SELECT meeting_key, circuit_short_name, circuit_id FROM mm
