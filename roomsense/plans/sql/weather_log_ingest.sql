-- Concatenated weather logs: each repeated header after the doubled first one starts the next day.
WITH f AS (
    SELECT *, regexp_extract(file_name, '[^/]*$') AS base, split_part(file_name, '/', 1) AS site
    FROM weather_csv_lines
), logs AS (
    SELECT *, CAST(strptime(regexp_extract(base, '^combined_hourly_weather_data_(\d{8})\.csv$', 1), '%d%m%Y') AS DATE) AS first_day,
           trim(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END) = 'Time,Temperature,Humidity' AS is_header
    FROM f WHERE regexp_matches(base, '^combined_hourly_weather_data_\d{8}\.csv$')
), n AS (
    SELECT *, COALESCE(sum(CAST(is_header AS INTEGER)) OVER (PARTITION BY file_name ORDER BY line_no
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM logs
), d AS (
    SELECT n.*, COALESCE(s.tz_offset, '+08:00') AS o, string_split(line, ',') AS fields
    FROM n LEFT JOIN sites s ON s.site = n.site
    WHERE NOT is_header AND trim(line) <> ''
), m AS (
    SELECT *, CASE WHEN regexp_full_match(trim(fields[1]), '\d{1,2}:\d{2}') AND CAST(split_part(trim(fields[1]), ':', 1) AS INTEGER) < 24 AND CAST(split_part(trim(fields[1]), ':', 2) AS INTEGER) < 60 THEN CAST(split_part(trim(fields[1]), ':', 1) AS INTEGER) * 60 + CAST(split_part(trim(fields[1]), ':', 2) AS INTEGER) END AS minutes FROM d
)
SELECT file_name, line_no, site,
       CASE WHEN minutes IS NOT NULL THEN to_timestamp(0) + to_microseconds(
           epoch_us(CAST(first_day + CAST(before - 2 AS INTEGER) AS TIMESTAMP)) + CAST(minutes // 60 * 60 AS BIGINT) * 60000000 - (CASE WHEN starts_with(replace(o, ':', ''), '-') THEN -1 ELSE 1 END)
           * (CAST(substr(replace(o, ':', ''), 2, 2) AS BIGINT) * 60 + COALESCE(TRY_CAST(substr(replace(o, ':', ''), 4, 2) AS BIGINT), 0))
           * 60000000) END AS time,
       TRY_CAST(NULLIF(regexp_extract(trim(replace(fields[2], chr(160), ' ')), '^([+-]?\d+(?:\.\d+)?)$', 1), '') AS DOUBLE) AS temperature,
       TRY_CAST(NULLIF(regexp_extract(trim(replace(fields[3], chr(160), ' ')), '^([+-]?\d+(?:\.\d+)?)$', 1), '') AS DOUBLE) / 100.0 AS humidity
FROM m
