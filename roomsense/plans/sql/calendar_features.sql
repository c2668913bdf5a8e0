-- Local calendar parts of each parsed history row.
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
), l AS (
    SELECT h.row_id, h.site, h.hour_start, COALESCE(s.tz_offset, '+08:00') AS o FROM h LEFT JOIN sites s ON s.site = h.site
    WHERE h.hour_start IS NOT NULL
), t AS (
    SELECT *, make_timestamp(epoch_us(hour_start) + (CASE WHEN starts_with(replace(o, ':', ''), '-') THEN -1 ELSE 1 END)
           * (CAST(substr(replace(o, ':', ''), 2, 2) AS BIGINT) * 60 + COALESCE(TRY_CAST(substr(replace(o, ':', ''), 4, 2) AS BIGINT), 0))
           * 60000000) AS loc FROM l
)
SELECT row_id, site, hour_start, CAST(year(loc) AS INTEGER) AS year, CAST(month(loc) AS INTEGER) AS month,
       CAST(day(loc) AS INTEGER) AS day, CAST(hour(loc) AS INTEGER) AS hour, CAST(minute(loc) AS INTEGER) AS minute
FROM t
