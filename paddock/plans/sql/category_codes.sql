-- Codes 0..k-1 of the sorted distinct training values of each category column.
WITH codes AS (
    SELECT column_name, value,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1 AS INTEGER) AS code
    FROM (
        SELECT DISTINCT column_name, value FROM (
            SELECT 'race' AS column_name, coalesce(CAST(race AS VARCHAR), 'nan') AS value FROM lap_features WHERE subset = 'train'
            UNION ALL
            SELECT 'circuit' AS column_name, coalesce(CAST(circuit AS VARCHAR), 'nan') AS value FROM lap_features WHERE subset = 'train'
            UNION ALL
            SELECT 'driver' AS column_name, coalesce(CAST(driver AS VARCHAR), 'nan') AS value FROM lap_features WHERE subset = 'train'
            UNION ALL
            SELECT 'constructor' AS column_name, coalesce(CAST(constructor AS VARCHAR), 'nan') AS value FROM lap_features WHERE subset = 'train'
        ))
)
SELECT * FROM codes
