"""Hourly aggregates of device readings and climate samples, and their join.

Means are exact: readings are summed as integer hundredths (climate samples
as integer millionths), so the 2-decimal result is the same on any engine and
any partitioning.  Partial aggregation runs before the shuffle, so a hot device
costs one partial row per task and hour, not one row per reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.functions.numeric import rounded_mean_from_units, to_units
from roomsense.functions.time import local_hour_start
from roomsense.sources.sites import with_site_offset

CLIMATE_SCALE = 6


def hourly_device_mean(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per (site, device, local hour) with rounded means and the reading count.

    ``readings`` holds valid 2-decimal readings in which a replayed ``seq`` may
    repeat.  Readings are spread by their ``seq`` as well, so a busy device's hour
    is not sent to one task; what follows is one partial sum per task and hour.
    """
    r = (with_site_offset(readings, sites)
         .withColumn("hour_start", local_hour_start("received_at", "tz_offset"))
         .select("site", "device", "hour_start", "seq",
                 to_units("temperature", 2).alias("_t"), to_units("humidity", 2).alias("_h")))
    once = (r.groupBy("site", "device", "hour_start", "seq")
            .agg(F.first("_t").alias("_t"), F.first("_h").alias("_h")))
    agg = (once.groupBy("site", "device", "hour_start")
           .agg(F.sum("_t").alias("_st"), F.sum("_h").alias("_sh"), F.count(F.lit(1)).alias("n_readings")))
    return agg.select(
        "site", "device", "hour_start",
        rounded_mean_from_units(F.col("_st"), F.col("n_readings"), 2).alias("device_temperature"),
        rounded_mean_from_units(F.col("_sh"), F.col("n_readings"), 2).alias("device_humidity"),
        "n_readings")


def hourly_climate_mean(samples: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per (site, local hour) with at least one sample: rounded means and n_samples."""
    s = (with_site_offset(samples, sites)
         .withColumn("hour_start", local_hour_start("polled_at", "tz_offset"))
         .withColumn("_t", to_units("climate_temperature", CLIMATE_SCALE))
         .withColumn("_h", to_units("climate_humidity", CLIMATE_SCALE)))
    agg = (s.groupBy("site", "hour_start")
           .agg(F.sum("_t").alias("_st"), F.sum("_h").alias("_sh"), F.count(F.lit(1)).alias("n_samples")))
    return agg.select(
        "site", "hour_start",
        rounded_mean_from_units(F.col("_st"), F.col("n_samples"), CLIMATE_SCALE).alias("climate_temperature"),
        rounded_mean_from_units(F.col("_sh"), F.col("n_samples"), CLIMATE_SCALE).alias("climate_humidity"),
        "n_samples")


def hourly_with_climate(device_hours: DataFrame, climate_hours: DataFrame) -> DataFrame:
    """Every device-hour with that hour's climate means, or nulls; climate-only hours give no row."""
    c = climate_hours.select("site", "hour_start", "climate_temperature", "climate_humidity")
    return (device_hours.join(c, ["site", "hour_start"], "left")
            .select("site", "device", "hour_start", "device_temperature", "device_humidity",
                    "climate_temperature", "climate_humidity", "n_readings"))
