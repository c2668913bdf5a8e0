-- Each measure filled from the next value within its device series.
WITH h AS (
    SELECT row_id, site, file_name,
           TRY_CAST(regexp_extract(file_name, 'device_(\d+)_temperature_data_', 1) AS INTEGER) AS device_number,
           CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.(\d{3}|\d{6})[+-]\d{2}:?\d{2}')
                THEN TRY_CAST(time AS TIMESTAMPTZ) END AS hour_start,
           CASE WHEN isnan(device_temperature) THEN NULL ELSE device_temperature END AS device_temperature,
           CASE WHEN isnan(device_humidity) THEN NULL ELSE device_humidity END AS device_humidity,
           CASE WHEN isnan(climate_temperature) THEN NULL ELSE climate_temperature END AS climate_temperature,
           CASE WHEN isnan(climate_humidity) THEN NULL ELSE climate_humidity END AS climate_humidity
    FROM hourly_history
), f AS (
    SELECT DISTINCT ON (site, file_name, hour_start) *
    FROM h WHERE hour_start IS NOT NULL
    ORDER BY site, file_name, hour_start, row_id
), b AS (
    SELECT site, file_name, any_value(device_number) AS device_number, min(hour_start) AS lo, max(hour_start) AS hi
    FROM f GROUP BY site, file_name
), g AS (
    SELECT site, file_name, device_number, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM b
), clean AS (
    SELECT g.site, g.file_name, g.device_number, g.hour_start,
           f.device_temperature, f.device_humidity, f.climate_temperature, f.climate_humidity
    FROM g LEFT JOIN f ON f.site = g.site AND f.file_name = g.file_name AND f.hour_start = g.hour_start
)
SELECT site, file_name, hour_start,
       first_value(device_temperature IGNORE NULLS) OVER w AS device_temperature,
       first_value(device_humidity IGNORE NULLS) OVER w AS device_humidity,
       first_value(climate_temperature IGNORE NULLS) OVER w AS climate_temperature,
       first_value(climate_humidity IGNORE NULLS) OVER w AS climate_humidity
FROM clean
WINDOW w AS (PARTITION BY site, device_number ORDER BY hour_start, file_name ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
