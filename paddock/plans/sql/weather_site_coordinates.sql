-- Each requested weather site resolved to the circuit whose alias it names.
WITH a AS (
    SELECT alias, min(id) AS circuit_id FROM (
        SELECT id, nullif(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), '') AS alias
        FROM circuits, unnest([circuit_short_name, location, circuit_name]) AS t(x))
    WHERE alias IS NOT NULL GROUP BY alias
), s AS (
    SELECT DISTINCT site FROM weather_snapshots
)
SELECT s.site, a.circuit_id, c.lat, c.lon
FROM s LEFT JOIN a ON nullif(lower(regexp_replace(s.site, '^\s+|\s+$', '', 'g')), '') = a.alias
       LEFT JOIN circuits c ON a.circuit_id = c.id
