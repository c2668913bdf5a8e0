-- Outdoor climate means per site and local hour from stored API samples.
WITH samples AS (
    SELECT w.site, epoch_us(w.polled_at) AS us, COALESCE(s.tz_offset, '+08:00') AS o,
           CAST(CAST(json_extract_string(body, '$.main.temp') AS DECIMAL(18, 6)) * 1000000 AS BIGINT) AS t6,
           CAST(CAST(json_extract_string(body, '$.main.humidity') AS DECIMAL(18, 6)) * 1000000 AS BIGINT) AS h6
    FROM weather_responses w LEFT JOIN sites s ON s.site = w.site
    WHERE status = 200 AND COALESCE(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
          THEN json_type(body, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           AND json_type(body, '$.main.humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') END, false)
), clim AS (
    SELECT site, us - (((us + off) % 3600000000) + 3600000000) % 3600000000 AS hs,
           sum(t6) AS st, sum(h6) AS sh, count(*) AS n
    FROM (SELECT *, (CASE WHEN starts_with(replace(o, ':', ''), '-') THEN -1 ELSE 1 END)
           * (CAST(substr(replace(o, ':', ''), 2, 2) AS BIGINT) * 60 + COALESCE(TRY_CAST(substr(replace(o, ':', ''), 4, 2) AS BIGINT), 0))
           * 60000000 AS off FROM samples) GROUP BY ALL
)
SELECT site, to_timestamp(0) + to_microseconds(hs) AS hour_start,
       sign(st) * ((2 * abs(st) + n * 10000) // (2 * n * 10000)) / 100.0 AS climate_temperature,
       sign(sh) * ((2 * abs(sh) + n * 10000) // (2 * n * 10000)) / 100.0 AS climate_humidity,
       n AS n_samples
FROM clim
