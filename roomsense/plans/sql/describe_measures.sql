-- Summary statistics with exact interpolated quartiles per measure.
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
)
SELECT 'device_temperature' AS measure, count(device_temperature) AS count, avg(device_temperature) AS mean, stddev_samp(device_temperature) AS stddev, min(device_temperature) AS min, quantile_cont(device_temperature, 0.25) AS q25, quantile_cont(device_temperature, 0.5) AS q50, quantile_cont(device_temperature, 0.75) AS q75, max(device_temperature) AS max FROM h
UNION ALL
SELECT 'device_humidity' AS measure, count(device_humidity) AS count, avg(device_humidity) AS mean, stddev_samp(device_humidity) AS stddev, min(device_humidity) AS min, quantile_cont(device_humidity, 0.25) AS q25, quantile_cont(device_humidity, 0.5) AS q50, quantile_cont(device_humidity, 0.75) AS q75, max(device_humidity) AS max FROM h
UNION ALL
SELECT 'climate_temperature' AS measure, count(climate_temperature) AS count, avg(climate_temperature) AS mean, stddev_samp(climate_temperature) AS stddev, min(climate_temperature) AS min, quantile_cont(climate_temperature, 0.25) AS q25, quantile_cont(climate_temperature, 0.5) AS q50, quantile_cont(climate_temperature, 0.75) AS q75, max(climate_temperature) AS max FROM h
UNION ALL
SELECT 'climate_humidity' AS measure, count(climate_humidity) AS count, avg(climate_humidity) AS mean, stddev_samp(climate_humidity) AS stddev, min(climate_humidity) AS min, quantile_cont(climate_humidity, 0.25) AS q25, quantile_cont(climate_humidity, 0.5) AS q50, quantile_cont(climate_humidity, 0.75) AS q75, max(climate_humidity) AS max FROM h
