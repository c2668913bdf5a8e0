-- Hourly bins per device series across files, forward-filled.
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
), r AS (
    SELECT * FROM h WHERE hour_start IS NOT NULL AND device_number IS NOT NULL
), b AS (
    SELECT site, device_number, min(hour_start) AS lo, max(hour_start) AS hi FROM r GROUP BY site, device_number
), g AS (
    SELECT site, device_number, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM b
), binned AS (
    SELECT r.site, r.device_number,
           b.lo + to_microseconds(CAST(floor((epoch_us(r.hour_start) - epoch_us(b.lo)) / 3600000000) AS BIGINT) * 3600000000) AS hour_start,
           avg(device_temperature) AS device_temperature, avg(device_humidity) AS device_humidity,
           avg(climate_temperature) AS climate_temperature, avg(climate_humidity) AS climate_humidity
    FROM r JOIN b ON b.site = r.site AND b.device_number = r.device_number
    GROUP BY ALL
), j AS (
    SELECT g.site, g.device_number, g.hour_start, binned.device_temperature, binned.device_humidity,
           binned.climate_temperature, binned.climate_humidity
    FROM g LEFT JOIN binned ON binned.site = g.site AND binned.device_number = g.device_number
                           AND binned.hour_start = g.hour_start
)
SELECT site, device_number, hour_start,
       last_value(device_temperature IGNORE NULLS) OVER w AS device_temperature,
       last_value(device_humidity IGNORE NULLS) OVER w AS device_humidity,
       last_value(climate_temperature IGNORE NULLS) OVER w AS climate_temperature,
       last_value(climate_humidity IGNORE NULLS) OVER w AS climate_humidity
FROM j
WINDOW w AS (PARTITION BY site, device_number ORDER BY hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
