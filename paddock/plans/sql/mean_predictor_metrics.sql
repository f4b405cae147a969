-- Error of the constant mean training label on the labelled test laps.
WITH m AS (
    SELECT avg(CAST("lapTime_ms" AS DOUBLE)) AS mean FROM lap_features
    WHERE subset = 'train' AND "lapTime_ms" IS NOT NULL
), e AS (
    SELECT CAST("lapTime_ms" AS DOUBLE) - m.mean AS e FROM lap_features CROSS JOIN m
    WHERE subset = 'test' AND "lapTime_ms" IS NOT NULL
)
SELECT 'mean' AS "Model", CAST(count(*) AS BIGINT) AS n, avg(abs(e)) AS "MAE", sqrt(avg(e * e)) AS "RMSE" FROM e
