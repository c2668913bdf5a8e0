-- Hourly indoor means per device and local hour with the site's outdoor means for that hour.
WITH m AS (
    SELECT DISTINCT ON (seq) seq, site, topic, payload, received_at
    FROM sensor_messages
    ORDER BY seq
), p AS (
    SELECT seq, site, received_at, payload AS j,
           CASE WHEN len(string_split(topic, '/')) >= 2 THEN string_split(topic, '/')[2] END AS device,
           COALESCE(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_obj
    FROM m
), t AS (
    SELECT *,
           CASE WHEN is_obj THEN json_type(j, '$.temperature') END AS tt,
           CASE WHEN is_obj THEN json_type(j, '$.humidity') END AS ht
    FROM p
), c AS (
    SELECT *,
           CASE
             WHEN device IS NULL THEN 'no_device'
             WHEN device = 'bridge' THEN 'bridge'
             WHEN NOT is_obj THEN 'bad_json'
             WHEN tt IS NULL OR tt = 'NULL' OR ht IS NULL OR ht = 'NULL' THEN 'missing_value'
             WHEN tt NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT') OR ht NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'not_number'
             WHEN NOT isfinite(CAST(json_extract_string(j, '$.temperature') AS DOUBLE))
               OR NOT isfinite(CAST(json_extract_string(j, '$.humidity') AS DOUBLE)) THEN 'not_finite'
           END AS reason
    FROM t
), r AS (
    SELECT c.seq, c.site, c.device, c.received_at,
           CAST(round(CAST(json_extract_string(j, '$.temperature') AS DECIMAL(18, 6)), 2) * 100 AS BIGINT) AS tc,
           CAST(round(CAST(json_extract_string(j, '$.humidity') AS DECIMAL(18, 6)), 2) * 100 AS BIGINT) AS hc,
           COALESCE(s.tz_offset, '+08:00') AS o
    FROM c LEFT JOIN sites s ON s.site = c.site
    WHERE reason IS NULL
), rh AS (
    SELECT *, epoch_us(received_at) AS us, (CASE WHEN starts_with(replace(o, ':', ''), '-') THEN -1 ELSE 1 END)
           * (CAST(substr(replace(o, ':', ''), 2, 2) AS BIGINT) * 60 + COALESCE(TRY_CAST(substr(replace(o, ':', ''), 4, 2) AS BIGINT), 0))
           * 60000000 AS off FROM r
), dev AS (
    SELECT site, device, us - (((us + off) % 3600000000) + 3600000000) % 3600000000 AS hs,
           sum(tc) AS st, sum(hc) AS sh, count(*) AS n
    FROM rh GROUP BY ALL
), samples AS (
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
SELECT d.site, d.device, to_timestamp(0) + to_microseconds(d.hs) AS hour_start,
       sign(d.st) * ((2 * abs(d.st) + d.n) // (2 * d.n)) / 100.0 AS device_temperature,
       sign(d.sh) * ((2 * abs(d.sh) + d.n) // (2 * d.n)) / 100.0 AS device_humidity,
       sign(k.st) * ((2 * abs(k.st) + k.n * 10000) // (2 * k.n * 10000)) / 100.0 AS climate_temperature,
       sign(k.sh) * ((2 * abs(k.sh) + k.n * 10000) // (2 * k.n * 10000)) / 100.0 AS climate_humidity,
       d.n AS n_readings
FROM dev d LEFT JOIN clim k ON k.site = d.site AND k.hs = d.hs
