-- Every lap with its category columns encoded by the training codes (-1 if unseen).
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
), enc AS (
    SELECT l.*, coalesce(c_race.code, -1) AS race_code,
           coalesce(c_circuit.code, -1) AS circuit_code,
           coalesce(c_driver.code, -1) AS driver_code,
           coalesce(c_constructor.code, -1) AS constructor_code
    FROM lap_features l
    LEFT JOIN codes c_race ON c_race.column_name = 'race' AND c_race.value = coalesce(CAST(l.race AS VARCHAR), 'nan')
    LEFT JOIN codes c_circuit ON c_circuit.column_name = 'circuit' AND c_circuit.value = coalesce(CAST(l.circuit AS VARCHAR), 'nan')
    LEFT JOIN codes c_driver ON c_driver.column_name = 'driver' AND c_driver.value = coalesce(CAST(l.driver AS VARCHAR), 'nan')
    LEFT JOIN codes c_constructor ON c_constructor.column_name = 'constructor' AND c_constructor.value = coalesce(CAST(l.constructor AS VARCHAR), 'nan')
)
SELECT row_id, race, circuit, driver, constructor, race_code, circuit_code, driver_code, constructor_code
FROM enc
