-- Missing values per subset and column (null, or NaN for floating columns), and a '*' total.
WITH per_col AS (
    SELECT subset, 'row_id' AS column_name, CAST(count_if("row_id" IS NULL) AS BIGINT) AS missing FROM lap_features GROUP BY subset
    UNION ALL
    SELECT subset, 'subset' AS column_name, CAST(count_if("subset" IS NULL) AS BIGINT) AS missing FROM lap_features GROUP BY subset
    UNION ALL
    SELECT subset, 'date' AS column_name, CAST(count_if("date" IS NULL) AS BIGINT) AS missing FROM lap_features GROUP BY subset
    UNION ALL
    SELECT subset, 'time' AS column_name, CAST(count_if("time" IS NULL) AS BIGINT) AS missing FROM lap_features GROUP BY subset
    UNION ALL
    SELECT subset, 'race' AS column_name, CAST(count_if("race" IS NULL) AS BIGINT) AS missing FROM lap_features GROUP BY subset
    UNION ALL
    SELECT subset, 'circuit' AS column_name, CAST(count_if("circuit" IS NULL) AS BIGINT) AS missing FROM lap_features GROUP BY subset
    UNION ALL
    SELECT subset, 'latitude' AS column_name, CAST(count_if(("latitude" IS NULL OR isnan("latitude"))) AS BIGINT) AS missing FROM lap_features GROUP BY subset
    UNION ALL
    SELECT subset, 'longitude' AS column_name, CAST(count_if(("longitude" IS NULL OR isnan("longitude"))) AS BIGINT) AS missing FROM lap_features GROUP BY subset
    UNION ALL
    SELECT subset, 'altitude' AS column_name, CAST(count_if(("altitude" IS NULL OR isnan("altitude"))) AS BIGINT) AS missing FROM lap_features GROUP BY subset
    UNION ALL
    SELECT subset, 'driver' AS column_name, CAST(count_if("driver" IS NULL) AS BIGINT) AS missing FROM lap_features GROUP BY subset
    UNION ALL
    SELECT subset, 'carNumber' AS column_name, CAST(count_if("carNumber" IS NULL) AS BIGINT) AS missing FROM lap_features GROUP BY subset
    UNION ALL
    SELECT subset, 'constructor' AS column_name, CAST(count_if("constructor" IS NULL) AS BIGINT) AS missing FROM lap_features GROUP BY subset
    UNION ALL
    SELECT subset, 'avgDriverFinish' AS column_name, CAST(count_if(("avgDriverFinish" IS NULL OR isnan("avgDriverFinish"))) AS BIGINT) AS missing FROM lap_features GROUP BY subset
    UNION ALL
    SELECT subset, 'avgConstructorFinish' AS column_name, CAST(count_if(("avgConstructorFinish" IS NULL OR isnan("avgConstructorFinish"))) AS BIGINT) AS missing FROM lap_features GROUP BY subset
    UNION ALL
    SELECT subset, 'lapNumber' AS column_name, CAST(count_if("lapNumber" IS NULL) AS BIGINT) AS missing FROM lap_features GROUP BY subset
    UNION ALL
    SELECT subset, 'lapPosition' AS column_name, CAST(count_if("lapPosition" IS NULL) AS BIGINT) AS missing FROM lap_features GROUP BY subset
    UNION ALL
    SELECT subset, 'pitStop' AS column_name, CAST(count_if("pitStop" IS NULL) AS BIGINT) AS missing FROM lap_features GROUP BY subset
    UNION ALL
    SELECT subset, 'pitCount' AS column_name, CAST(count_if("pitCount" IS NULL) AS BIGINT) AS missing FROM lap_features GROUP BY subset
    UNION ALL
    SELECT subset, 'pitTime_ms' AS column_name, CAST(count_if("pitTime_ms" IS NULL) AS BIGINT) AS missing FROM lap_features GROUP BY subset
    UNION ALL
    SELECT subset, 'lapTime_ms' AS column_name, CAST(count_if("lapTime_ms" IS NULL) AS BIGINT) AS missing FROM lap_features GROUP BY subset
)
SELECT * FROM per_col
UNION ALL
SELECT subset, '*', CAST(sum(missing) AS BIGINT) FROM per_col GROUP BY subset
