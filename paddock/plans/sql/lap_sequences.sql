-- Each lap with the scaled features of the five previous laps of the same driver and race.
WITH stats AS (
    SELECT min(CAST("latitude" AS DOUBLE)) AS "latitude_min", max(CAST("latitude" AS DOUBLE)) AS "latitude_max",
           min(CAST("longitude" AS DOUBLE)) AS "longitude_min", max(CAST("longitude" AS DOUBLE)) AS "longitude_max",
           min(CAST("altitude" AS DOUBLE)) AS "altitude_min", max(CAST("altitude" AS DOUBLE)) AS "altitude_max",
           min(CAST("carNumber" AS DOUBLE)) AS "carNumber_min", max(CAST("carNumber" AS DOUBLE)) AS "carNumber_max",
           min(CAST("avgDriverFinish" AS DOUBLE)) AS "avgDriverFinish_min", max(CAST("avgDriverFinish" AS DOUBLE)) AS "avgDriverFinish_max",
           min(CAST("avgConstructorFinish" AS DOUBLE)) AS "avgConstructorFinish_min", max(CAST("avgConstructorFinish" AS DOUBLE)) AS "avgConstructorFinish_max",
           min(CAST("lapNumber" AS DOUBLE)) AS "lapNumber_min", max(CAST("lapNumber" AS DOUBLE)) AS "lapNumber_max",
           min(CAST("lapPosition" AS DOUBLE)) AS "lapPosition_min", max(CAST("lapPosition" AS DOUBLE)) AS "lapPosition_max",
           min(CAST("pitStop" AS DOUBLE)) AS "pitStop_min", max(CAST("pitStop" AS DOUBLE)) AS "pitStop_max",
           min(CAST("pitCount" AS DOUBLE)) AS "pitCount_min", max(CAST("pitCount" AS DOUBLE)) AS "pitCount_max",
           min(CAST("pitTime_ms" AS DOUBLE)) AS "pitTime_ms_min", max(CAST("pitTime_ms" AS DOUBLE)) AS "pitTime_ms_max",
           min(CAST("lapTime_ms" AS DOUBLE)) AS "lapTime_ms_min", max(CAST("lapTime_ms" AS DOUBLE)) AS "lapTime_ms_max"
    FROM lap_features WHERE subset = 'train'
), steps AS (
    SELECT row_id, race, driver, "lapNumber", subset, "lapTime_ms",
           [CASE WHEN "latitude" IS NULL THEN NULL WHEN "latitude_max" = "latitude_min" THEN 0.0
                 ELSE (CAST("latitude" AS DOUBLE) - "latitude_min") / ("latitude_max" - "latitude_min") END, CASE WHEN "longitude" IS NULL THEN NULL WHEN "longitude_max" = "longitude_min" THEN 0.0
                 ELSE (CAST("longitude" AS DOUBLE) - "longitude_min") / ("longitude_max" - "longitude_min") END, CASE WHEN "altitude" IS NULL THEN NULL WHEN "altitude_max" = "altitude_min" THEN 0.0
                 ELSE (CAST("altitude" AS DOUBLE) - "altitude_min") / ("altitude_max" - "altitude_min") END, CASE WHEN "carNumber" IS NULL THEN NULL WHEN "carNumber_max" = "carNumber_min" THEN 0.0
                 ELSE (CAST("carNumber" AS DOUBLE) - "carNumber_min") / ("carNumber_max" - "carNumber_min") END, CASE WHEN "avgDriverFinish" IS NULL THEN NULL WHEN "avgDriverFinish_max" = "avgDriverFinish_min" THEN 0.0
                 ELSE (CAST("avgDriverFinish" AS DOUBLE) - "avgDriverFinish_min") / ("avgDriverFinish_max" - "avgDriverFinish_min") END, CASE WHEN "avgConstructorFinish" IS NULL THEN NULL WHEN "avgConstructorFinish_max" = "avgConstructorFinish_min" THEN 0.0
                 ELSE (CAST("avgConstructorFinish" AS DOUBLE) - "avgConstructorFinish_min") / ("avgConstructorFinish_max" - "avgConstructorFinish_min") END, CASE WHEN "lapNumber" IS NULL THEN NULL WHEN "lapNumber_max" = "lapNumber_min" THEN 0.0
                 ELSE (CAST("lapNumber" AS DOUBLE) - "lapNumber_min") / ("lapNumber_max" - "lapNumber_min") END, CASE WHEN "lapPosition" IS NULL THEN NULL WHEN "lapPosition_max" = "lapPosition_min" THEN 0.0
                 ELSE (CAST("lapPosition" AS DOUBLE) - "lapPosition_min") / ("lapPosition_max" - "lapPosition_min") END, CASE WHEN "pitStop" IS NULL THEN NULL WHEN "pitStop_max" = "pitStop_min" THEN 0.0
                 ELSE (CAST("pitStop" AS DOUBLE) - "pitStop_min") / ("pitStop_max" - "pitStop_min") END, CASE WHEN "pitCount" IS NULL THEN NULL WHEN "pitCount_max" = "pitCount_min" THEN 0.0
                 ELSE (CAST("pitCount" AS DOUBLE) - "pitCount_min") / ("pitCount_max" - "pitCount_min") END, CASE WHEN "pitTime_ms" IS NULL THEN NULL WHEN "pitTime_ms_max" = "pitTime_ms_min" THEN 0.0
                 ELSE (CAST("pitTime_ms" AS DOUBLE) - "pitTime_ms_min") / ("pitTime_ms_max" - "pitTime_ms_min") END] AS step
    FROM lap_features CROSS JOIN stats
), hist AS (
    SELECT row_id, race, driver, "lapNumber", subset, "lapTime_ms" AS label,
           list(step) OVER (PARTITION BY race, driver ORDER BY "lapNumber" NULLS FIRST, row_id
                            ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS history
    FROM steps
)
SELECT row_id, race, driver, "lapNumber", subset, history, label FROM hist WHERE len(history) = 5
