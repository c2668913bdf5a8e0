-- Every stored API response as a climate sample or an error message.
WITH r AS (
    SELECT *, COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_obj FROM weather_responses
), v AS (
    SELECT *,
           COALESCE(status = 200, false) AND is_obj AS ok,
           CASE WHEN is_obj THEN json_type(body, '$.main.temp') END AS tt,
           CASE WHEN is_obj THEN json_type(body, '$.main.humidity') END AS ht,
           CASE WHEN is_obj AND json_type(body, '$.message') = 'VARCHAR' THEN json_extract_string(body, '$.message') END AS msg
    FROM r
), x AS (
    SELECT response_id, site, polled_at,
           CASE WHEN ok AND tt IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(body, '$.main.temp') AS DOUBLE) END AS climate_temperature,
           CASE WHEN ok AND ht IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(body, '$.main.humidity') AS DOUBLE) END AS climate_humidity,
           CASE WHEN ok THEN NULL ELSE COALESCE(msg, 'Unknown error') END AS error_message
    FROM v
)
SELECT *, climate_temperature IS NOT NULL AND climate_humidity IS NOT NULL AS is_sample FROM x
