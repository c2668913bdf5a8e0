"""Completing captured hours with outdoor values from the scraped weather files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.operators.keys import join_null_safe
from roomsense.plans.capture import hourly_upsert
from roomsense.plans.weather import weather_csv_ingest, weather_log_ingest

KEY = ["site", "device_number", "hour_start"]
HOUR_US = 3_600_000_000


def weather_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outdoor values of all weather files, humidity in percent; an observation found in several files counts once."""
    values = ["site", "time", "temperature", "humidity"]
    rows = weather_csv_ingest(spark, base_dir).select(values).unionByName(weather_log_ingest(spark, base_dir).select(values))
    return rows.where("time is not null").distinct().withColumn("humidity", F.col("humidity") * 100)


def observed_hours(hours: DataFrame, observations: DataFrame) -> DataFrame:
    """Mean observed ``temperature`` and ``humidity`` of each (site, hour_start) from then up to one hour later.

    Hours may start at any minute.  Each meets the two clock hours that it can
    overlap, so the join stays an equality on site and clock hour.
    """
    clock_hour = F.floor(F.unix_micros("hour_start") / HOUR_US)
    spans = hours.select("site", "hour_start").distinct().withColumn("clock_hour", F.explode(F.array(clock_hour, clock_hour + 1)))
    seen = observations.withColumn("clock_hour", F.floor(F.unix_micros("time") / HOUR_US))
    after = F.unix_micros("time") - F.unix_micros("hour_start")
    return (spans.join(seen, ["site", "clock_hour"]).where((after >= 0) & (after < HOUR_US))
            .groupBy("site", "hour_start").agg(F.avg("temperature").alias("temperature"), F.avg("humidity").alias("humidity")))


def fill_climate(hourly: DataFrame, observations: DataFrame) -> DataFrame:
    """``hourly`` with missing outdoor values taken from ``observations``, each measure on its own, and ``is_filled``.

    No stored value changes, 0.0 included, and what nobody observed stays null.
    """
    missing = hourly.where("climate_temperature is null or climate_humidity is null")
    rows = join_null_safe(hourly, observed_hours(missing, observations), ["site", "hour_start"], "left")
    filled = [F.col(c).isNull() & F.col(seen).isNotNull() for c, seen in (("climate_temperature", "temperature"), ("climate_humidity", "humidity"))]
    return rows.select(*KEY, "device_temperature", "device_humidity", F.coalesce("climate_temperature", "temperature").alias("climate_temperature"),
                       F.coalesce("climate_humidity", "humidity").alias("climate_humidity"), (filled[0] | filled[1]).alias("is_filled"))


def climate_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored and newly captured hours, their outdoor gaps filled from the weather files."""
    return fill_climate(hourly_upsert(spark, base_dir), weather_observations(spark, base_dir))


def write_climate_backfill(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Store the completed hourly table in ``out_dir``, which must not exist yet."""
    climate_backfill(spark, base_dir).write.parquet(out_dir)
