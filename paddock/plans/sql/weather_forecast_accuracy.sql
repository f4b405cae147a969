-- Errors of temperature and rain forecasts by whole days of lead.
WITH ok AS (
    SELECT DISTINCT *, lower(regexp_replace(site, '^\s+|\s+$', '', 'g')) AS place FROM weather_snapshots
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), periods AS (
    SELECT place, fetched_at, unnest(CAST(json_extract(body, '$.list') AS JSON[])) AS r
    FROM ok WHERE request_type = 'forecast' AND json_type(body, '$.list') = 'ARRAY'
), forecasts AS (
    SELECT place, fetched_at, to_timestamp(TRY_CAST(json_extract_string(r, '$.dt') AS DOUBLE)) AS period_start,
           TRY_CAST(json_extract_string(r, '$.main.temp') AS DOUBLE) AS temp_k,
           TRY_CAST(json_extract_string(r, '$.pop') AS DOUBLE) AS pop
    FROM periods
), seen AS (
    SELECT place, fetched_at, TRY_CAST(json_extract_string(body, '$.main.temp') AS DOUBLE) AS temp_k,
           CAST(json_extract_string(body, '$.weather[0].main') = 'Rain' AS INTEGER) AS rain
    FROM ok WHERE request_type = 'current'
)
SELECT CAST(floor((epoch_us(s.fetched_at) - epoch_us(f.fetched_at)) / 86400000000) AS INTEGER) AS lead_days,
       count(*) AS pairs, avg(abs(f.temp_k - s.temp_k)) AS temp_error, avg(power(f.pop - s.rain, 2)) AS rain_error
FROM forecasts f JOIN seen s ON s.place = f.place AND s.fetched_at >= f.period_start
    AND s.fetched_at < f.period_start + INTERVAL 3 HOUR AND f.fetched_at < s.fetched_at
GROUP BY ALL
