-- Distinct rejected messages with the first failing reason.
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
)
SELECT seq, site, device, received_at, reason FROM c WHERE reason IS NOT NULL
