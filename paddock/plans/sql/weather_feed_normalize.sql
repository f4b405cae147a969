-- Successful weather responses as tagged records, forecasts split into periods.
WITH ok AS (
    SELECT *, coalesce(request_type = 'forecast' AND json_type(body, '$.list') = 'ARRAY', false) AS split
    FROM weather_snapshots
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
), periods AS (
    SELECT fetched_at, site, lat, lon, body,
           unnest(generate_series(0, CAST(json_array_length(body, '$.list') AS BIGINT) - 1)) AS i
    FROM ok WHERE split
)
SELECT timezone('UTC', fetched_at) AS fetched_at, site, request_type AS data_type, lat, lon, CAST(NULL AS INTEGER) AS period_index,
       body AS record
FROM ok WHERE NOT split
UNION ALL
SELECT timezone('UTC', fetched_at), site, 'forecast_period', lat, lon, CAST(i AS INTEGER),
       CAST(json_extract(body, '$.list[' || i || ']') AS VARCHAR)
FROM periods
