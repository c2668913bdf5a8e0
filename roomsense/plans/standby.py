"""Merging the hourly files of a standby capture machine into the captured hourly table.

The standby machine hears readings that the main one misses, so both means of
an hour count, each by its number of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.functions.time import local_month
from roomsense.operators.cleaning import keep_first
from roomsense.operators.merge import CLIMATE, DEVICE, merged_value
from roomsense.plans.capture import capture_from_readings, registry_from_readings, staged_readings
from roomsense.sources.history import MEASURES, parse_history
from roomsense.sources.sinks import stage, write_partitioned
from roomsense.sources.sites import with_site_offset
from roomsense.sources.tables import read_table

KEY = ["site", "device", "hour_start"]


def standby_rows(standby: DataFrame, registry: DataFrame) -> DataFrame:
    """Standby rows with their ``device`` and, where one of both is missing, the ``reason`` to reject them.

    Of several devices with one number at a site, the first by name is taken.
    """
    devices = registry.groupBy("site", "device_number").agg(F.min("device").alias("device"))
    reason = F.when(F.col("hour_start").isNull(), "no_time").when(F.col("device").isNull(), "unknown_device")
    return parse_history(standby).join(devices, ["site", "device_number"], "left").withColumn("reason", reason)


def merge_standby(live: DataFrame, standby: DataFrame) -> DataFrame:
    """Live hours and accepted standby rows as one row per (site, device, hour).

    Device means of hours on both sides are weighted by their readings, a
    standby count below 1 as 1.  Outdoor values are the live ones where they
    exist.  A missing value on one side leaves that of the other.
    """
    values = [*DEVICE, *CLIMATE, "n_readings"]
    first = keep_first(standby, KEY, "row_id", values)
    a, b = (t.select(*KEY, F.struct(*values).alias(side)) for t, side in ((live, "live"), (first, "standby")))
    weight = F.greatest("standby.n_readings", F.lit(1))
    means = [merged_value(F.col(f"standby.{c}"), F.col(f"live.{c}"), F.col("live.n_readings"), "weighted", weight).alias(c) for c in DEVICE]
    count = F.coalesce("live.n_readings", F.lit(0)) + F.coalesce("standby.n_readings", F.lit(0))
    source = F.when(F.col("standby").isNull(), "live").when(F.col("live").isNull(), "standby").otherwise("both")
    return a.join(b, KEY, "full_outer").select(
        *KEY, *means, *(F.coalesce(f"live.{c}", f"standby.{c}").alias(c) for c in CLIMATE), count.cast("long").alias("n_readings"), source.alias("source"))


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    readings = staged_readings(spark, base_dir)
    standby = standby_rows(read_table(spark, base_dir, "standby_hours"), registry_from_readings(spark, base_dir, readings))
    return capture_from_readings(spark, base_dir, readings), standby


def standby_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Captured hours completed and corrected by those of the standby machine."""
    live, standby = _inputs(spark, base_dir)
    return merge_standby(live, standby.where("reason is null"))


def write_standby_merge(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Store the merged hours by local month in ``<out_dir>/hourly``, and rejected standby rows in ``<out_dir>/rejected``."""
    live, standby = _inputs(spark, base_dir)
    standby = stage(standby, "standby-rows")
    standby.where("reason is not null").select("row_id", "site", "file_name", "device_number", "hour_start", *MEASURES, "n_readings", "reason") \
        .write.parquet(f"{out_dir}/rejected")
    merged = with_site_offset(merge_standby(live, standby.where("reason is null")), read_table(spark, base_dir, "sites"))
    write_partitioned(merged.withColumn("month", local_month("hour_start", "tz_offset")).drop("tz_offset"), f"{out_dir}/hourly", ["month"])
