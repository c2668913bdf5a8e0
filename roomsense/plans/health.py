"""Daily health of every sensor, to find dead batteries, weak links and silent devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.functions.time import local_date, local_wall_clock
from roomsense.sources.messages import classify_messages, json_number_field, one_per_seq
from roomsense.sources.sites import with_site_offset
from roomsense.sources.tables import read_table

DEVICE = ["site", "device"]
FIELDS = ("battery", "linkquality")


def device_messages(messages: DataFrame) -> DataFrame:
    """One row per message of a device: ``is_valid``, and ``battery`` and ``linkquality`` of valid readings that have them as finite numbers."""
    sent = classify_messages(messages).where("device is not null and device != 'bridge'")
    parses = [F.from_json("payload", ", ".join(f"{name} {kind}" for name in FIELDS)).alias(kind) for kind in ("string", "double")]
    sent = sent.select("*", F.inline(F.array(F.struct(*parses))))
    is_valid = F.col("reason").isNull()
    values = [F.when(is_valid & json_number_field(F.col(f"string.{name}"), F.col(f"double.{name}"))[2], F.col(f"double.{name}")).alias(name) for name in FIELDS]
    return one_per_seq(sent.select("seq", *DEVICE, "received_at", is_valid.alias("is_valid"), *values))


def daily_health(messages: DataFrame, registry: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per known device and local day of its site, from the site's first to its last message.

    Sums per clock hour come first, so a busy device's day is not gathered in
    one place.  Days without a valid reading have 24 silent hours.
    """
    sent = with_site_offset(device_messages(messages), sites)
    sent = sent.withColumn("day", local_date("received_at", "tz_offset")).withColumn("hour", F.hour(local_wall_clock("received_at", "tz_offset")))
    hours = sent.groupBy(*DEVICE, "day", "hour").agg(
        F.count_if("is_valid").alias("valid"), F.count_if(~F.col("is_valid")).alias("rejected"), F.min("battery").alias("battery"),
        F.sum("linkquality").alias("links"), F.count("linkquality").alias("n_links"))
    days = hours.groupBy(*DEVICE, "day").agg(
        F.sum("valid").alias("valid_readings"), F.sum("rejected").alias("rejected_messages"), F.count_if(F.col("valid") > 0).alias("heard"),
        F.min("battery").alias("lowest_battery"), (F.sum("links") / F.nullif(F.sum("n_links"), F.lit(0))).alias("mean_linkquality"))
    span = days.groupBy("site").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    known = registry.select(DEVICE).unionByName(days.select(DEVICE)).distinct()
    grid = known.join(span, "site").select(*DEVICE, F.explode(F.sequence("first", "last")).alias("day"))
    return grid.join(days, [*DEVICE, "day"], "left").select(
        *DEVICE, "day", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("valid_readings", "rejected_messages")),
        (24 - F.coalesce("heard", F.lit(0))).cast("int").alias("silent_hours"), "lowest_battery", "mean_linkquality")


def device_health_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid and rejected messages, silent hours, lowest battery and mean link quality per device and day."""
    return daily_health(*(read_table(spark, base_dir, name) for name in ("sensor_messages", "device_registry", "sites")))
