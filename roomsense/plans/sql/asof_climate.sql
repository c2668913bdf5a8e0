-- Each valid reading with its site's latest climate sample at or before it (DuckDB's ASOF JOIN).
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
    SELECT seq, site, device, received_at,
           CAST(round(CAST(json_extract_string(j, '$.temperature') AS DECIMAL(18, 6)), 2) AS DOUBLE) AS temperature,
           CAST(round(CAST(json_extract_string(j, '$.humidity') AS DECIMAL(18, 6)), 2) AS DOUBLE) AS humidity
    FROM c WHERE reason IS NULL
), samples AS (
    SELECT site, polled_at, response_id,
           CAST(json_extract_string(body, '$.main.temp') AS DOUBLE) AS climate_temperature,
           CAST(json_extract_string(body, '$.main.humidity') AS DOUBLE) AS climate_humidity
    FROM weather_responses
    WHERE status = 200 AND COALESCE(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
          THEN json_type(body, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           AND json_type(body, '$.main.humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') END, false)
), latest AS (
    SELECT DISTINCT ON (site, polled_at) * FROM samples ORDER BY site, polled_at, response_id DESC
)
SELECT r.seq, r.site, r.device, r.received_at, r.temperature, r.humidity,
       l.climate_temperature, l.climate_humidity, l.polled_at AS climate_polled_at
FROM r ASOF LEFT JOIN latest l ON r.site = l.site AND r.received_at >= l.polled_at
