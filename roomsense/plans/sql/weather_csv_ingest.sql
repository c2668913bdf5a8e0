-- Daily weather CSV lines bound by each file's own header, typed and time-stamped in the site's offset.
WITH f AS (
    SELECT *, regexp_extract(file_name, '[^/]*$') AS base, split_part(file_name, '/', 1) AS site
    FROM weather_csv_lines
), daily AS (
    SELECT *, CAST(strptime(regexp_extract(base, '^hourly_weather_data_(\d{8})\.csv$', 1), '%d%m%Y') AS DATE) AS fdate
    FROM f WHERE regexp_matches(base, '^hourly_weather_data_\d{8}\.csv$')
), hdr AS (
    SELECT file_name,
           list_transform(string_split(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END, ','),
                          lambda x: trim(x)) AS names
    FROM daily WHERE line_no = 1
), pos AS (
    SELECT file_name, COALESCE(list_position(names, 'Time'), 0) AS ti,
           COALESCE(list_position(names, 'Temperature'), 0) AS pi, COALESCE(list_position(names, 'Humidity'), 0) AS hi
    FROM hdr
), d AS (
    SELECT daily.file_name, daily.line_no, daily.site, daily.fdate, COALESCE(s.tz_offset, '+08:00') AS o,
           string_split(daily.line, ',') AS fields, pos.ti, pos.pi, pos.hi
    FROM daily JOIN pos ON pos.file_name = daily.file_name LEFT JOIN sites s ON s.site = daily.site
    WHERE daily.line_no > 1 AND trim(daily.line) <> '' AND pos.ti > 0 AND pos.pi > 0
), v AS (
    SELECT *, fields[ti] AS clock, fields[pi] AS temp_text, CASE WHEN hi > 0 THEN fields[hi] END AS hum_text FROM d
), m AS (
    SELECT *, CASE WHEN regexp_full_match(trim(clock), '\d{1,2}:\d{2}') AND CAST(split_part(trim(clock), ':', 1) AS INTEGER) < 24 AND CAST(split_part(trim(clock), ':', 2) AS INTEGER) < 60 THEN CAST(split_part(trim(clock), ':', 1) AS INTEGER) * 60 + CAST(split_part(trim(clock), ':', 2) AS INTEGER) END AS minutes FROM v
)
SELECT file_name, line_no, site,
       CASE WHEN minutes IS NOT NULL THEN to_timestamp(0) + to_microseconds(
           epoch_us(CAST(fdate AS TIMESTAMP)) + CAST(minutes AS BIGINT) * 60000000 - (CASE WHEN starts_with(replace(o, ':', ''), '-') THEN -1 ELSE 1 END)
           * (CAST(substr(replace(o, ':', ''), 2, 2) AS BIGINT) * 60 + COALESCE(TRY_CAST(substr(replace(o, ':', ''), 4, 2) AS BIGINT), 0))
           * 60000000) END AS time,
       TRY_CAST(NULLIF(regexp_extract(replace(temp_text, chr(160), ' '), '^\s*([+-]?\d+(?:\.\d+)?)\s*°C\s*$', 1), '') AS DOUBLE) AS temperature,
       TRY_CAST(NULLIF(regexp_extract(replace(hum_text, chr(160), ' '), '^\s*([+-]?\d+(?:\.\d+)?)\s*%\s*$', 1), '') AS DOUBLE) / 100.0 AS humidity
FROM m
