"""Tumbling local hours over the message stream with Spark's own state store.

Readings are stamped with the start of their local hour, de-duplicated by seq
within the watermark, averaged per (site, device, hour) in exact integer
units, and emitted once in append mode when the watermark passes the hour.
Climate means come from a static table (stream-static join after the
aggregate).  State is bounded by the watermark delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.functions.numeric import rounded_mean_from_units, to_units
from roomsense.functions.time import local_hour_start
from roomsense.sources.messages import classify_messages
from roomsense.sources.sites import with_site_offset


def hourly_windows(messages: DataFrame, sites: DataFrame, climate_hours: DataFrame,
                   delay: str = "6 hours") -> DataFrame:
    valid = classify_messages(messages).where(F.col("reason").isNull())
    stamped = (with_site_offset(valid, sites)
               .withColumn("hour_start", local_hour_start("received_at", "tz_offset"))
               .withWatermark("hour_start", delay)
               .dropDuplicatesWithinWatermark(["seq"]))
    agg = (stamped.groupBy("site", "device", "hour_start")
           .agg(F.sum(to_units("temperature", 2)).alias("_st"), F.sum(to_units("humidity", 2)).alias("_sh"),
                F.count(F.lit(1)).alias("n_readings")))
    means = agg.select("site", "device", "hour_start",
                       rounded_mean_from_units(F.col("_st"), F.col("n_readings"), 2).alias("device_temperature"),
                       rounded_mean_from_units(F.col("_sh"), F.col("n_readings"), 2).alias("device_humidity"),
                       "n_readings")
    return means.join(climate_hours.select("site", "hour_start", "climate_temperature", "climate_humidity"),
                      ["site", "hour_start"], "left")
