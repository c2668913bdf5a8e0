"""Daily weather CSV files and concatenated weather logs, stored one row per line.

Spark's CSV reader binds columns by position, but these files reorder or
rename columns, so each file's header line is read first and every data line
is bound by that file's own header.  Files are grouped by name with ordinary
joins; no file is ever read whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomsense.functions.numeric import first_number, parse_percent_fraction, parse_temperature_text
from roomsense.functions.time import DEFAULT_OFFSET, from_local, parse_clock_minutes

DAILY_PATTERN = r"^hourly_weather_data_(\d{8})\.csv$"
LOG_PATTERN = r"^combined_hourly_weather_data_(\d{8})\.csv$"
LOG_HEADER = "Time,Temperature,Humidity"


def _base_name(col="file_name"):
    return F.element_at(F.split(F.col(col), "/"), -1)


def _site(col="file_name"):
    return F.get(F.split(F.col(col), "/"), 0)


def _strip_bom(c):
    return F.regexp_replace(c, "^\\ufeff", "")


def _date_from(pattern):
    return F.to_date(F.regexp_extract(_base_name(), pattern, 1), "ddMMyyyy")


def daily_files(lines: DataFrame) -> DataFrame:
    """Lines of files named like ``hourly_weather_data_DDMMYYYY.csv``, with site and file date."""
    return (lines.where(_base_name().rlike(DAILY_PATTERN))
            .withColumn("site", _site())
            .withColumn("file_date", _date_from(DAILY_PATTERN)))


def parse_daily(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    """file_name, line_no, site, time, temperature, humidity for each data line of usable files.

    ``offsets``: site, tz_offset (already defaulted).
    """
    files = daily_files(lines)
    headers = (files.where(F.col("line_no") == 1)
               .select("file_name", F.transform(F.split(_strip_bom(F.col("line")), ","), lambda x: F.trim(x))
                       .alias("_names")))
    headers = headers.select(
        "file_name",
        F.array_position("_names", "Time").alias("_ti"),
        F.array_position("_names", "Temperature").alias("_pi"),
        F.array_position("_names", "Humidity").alias("_hi"))
    usable = headers.where((F.col("_ti") > 0) & (F.col("_pi") > 0))
    data = (files.where((F.col("line_no") > 1) & (F.trim(F.col("line")) != ""))
            .join(usable, "file_name")
            .join(offsets, "site", "left")
            .withColumn("tz_offset", F.coalesce(F.col("tz_offset"), F.lit(DEFAULT_OFFSET))))
    fields = F.split(F.col("line"), ",")
    clock = F.get(fields, F.col("_ti") - 1)
    temp = F.get(fields, F.col("_pi") - 1)
    hum = F.when(F.col("_hi") > 0, F.get(fields, F.col("_hi") - 1))
    minutes = parse_clock_minutes(clock)
    return data.select(
        "file_name", "line_no", "site",
        F.when(minutes.isNotNull(), from_local(F.col("file_date"), minutes, "tz_offset")).alias("time"),
        parse_temperature_text(temp).alias("temperature"),
        parse_percent_fraction(hum).alias("humidity"))


def parse_logs(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    """Concatenated logs: a repeated header starts each further day after the doubled first one."""
    files = (lines.where(_base_name().rlike(LOG_PATTERN))
             .withColumn("site", _site())
             .withColumn("first_day", _date_from(LOG_PATTERN))
             .withColumn("_is_header", F.trim(_strip_bom(F.col("line"))) == LOG_HEADER))
    w = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("_headers_before", F.coalesce(F.sum(F.col("_is_header").cast("int")).over(w), F.lit(0)))
    data = (files.where(~F.col("_is_header") & (F.trim(F.col("line")) != ""))
            .join(offsets, "site", "left")
            .withColumn("tz_offset", F.coalesce(F.col("tz_offset"), F.lit(DEFAULT_OFFSET))))
    fields = F.split(F.col("line"), ",")
    minutes = parse_clock_minutes(F.get(fields, 0), "1,2")
    hour_minutes = F.floor(minutes / 60) * 60
    day = F.date_add(F.col("first_day"), (F.col("_headers_before") - 2).cast("int"))
    return data.select(
        "file_name", "line_no", "site",
        F.when(minutes.isNotNull(), from_local(day, hour_minutes, "tz_offset")).alias("time"),
        first_number(F.get(fields, 1)).alias("temperature"),
        (first_number(F.get(fields, 2)) / 100.0).alias("humidity"))
