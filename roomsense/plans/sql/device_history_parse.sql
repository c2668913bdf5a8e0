-- Stored hourly rows with parsed instants, device numbers and NaN as null.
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
SELECT * FROM h
