"""Streaming capture: the hourly device/climate table kept current from the message stream.

Per micro-batch:

1. rejected messages go to the quarantine store with their reason;
2. valid readings go to the readings store, partitioned by UTC day and batch;
3. every (site, device, hour) touched by the batch is recomputed from all
   stored readings of its day, de-duplicated by ``seq`` (so a seq replayed in a
   later batch counts once and a late row updates its old hour) and written to
   the hourly log under this batch id.

The stored table is the hourly log resolved to each key's latest batch.  Now
and then the resolved log is written as a snapshot, which counts as soon as it
is complete.  Readers take the newest snapshot and only the batches after it,
so what they read does not grow with the number of batches.  The log holds no
climate: it is joined when the table is read, so samples that
arrive late reach hours written long before, and no writer competes with the
stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomsense.functions.numeric import rounded_mean_from_units, to_units
from roomsense.functions.time import local_hour_start
from roomsense.operators.hourly import hourly_with_climate
from roomsense.sources.messages import classify_messages, one_per_seq
from roomsense.sources.sites import with_site_offset
from roomsense.streaming import store

READINGS_SCHEMA = ("seq bigint, site string, device string, received_at timestamp, hour_start timestamp, "
                   "_t bigint, _h bigint, day date")
HOURLY_SCHEMA = ("site string, device string, hour_start timestamp, device_temperature double, "
                 "device_humidity double, n_readings bigint")

HOURLY_KEY = ["site", "device", "hour_start"]
#: Batches after which the hourly log is written as a snapshot again.
SNAPSHOT_EVERY = 16


def _paths(root: str) -> dict[str, str]:
    return {"quarantine": f"{root}/quarantine", "readings": f"{root}/readings", "hourly": f"{root}/hourly", "snapshots": f"{root}/hourly_snapshots"}


def newest_snapshot(spark: SparkSession, root: str) -> int | None:
    """The last batch in the newest complete snapshot."""
    return store.newest_snapshot(spark, _paths(root)["snapshots"])


def hourly_log(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rows with their ``batch``: the newest snapshot and all batches after it."""
    return store.read_log(spark, _paths(root)["hourly"], _paths(root)["snapshots"], HOURLY_SCHEMA)


def process_batch(batch: DataFrame, batch_id: int, root: str, sites: DataFrame) -> None:
    spark = batch.sparkSession
    p = _paths(root)
    classified = classify_messages(store.spread(batch)).drop("topic", "payload").persist()  # read twice; the texts are not needed again
    rejected = classified.where(F.col("reason").isNotNull()).select("seq", "site", "device", "received_at", "reason")
    store.write_batch(one_per_seq(rejected), p["quarantine"], batch_id)
    valid = classified.where(F.col("reason").isNull())
    valid = (with_site_offset(valid, sites)
             .withColumn("hour_start", local_hour_start("received_at", "tz_offset"))
             .select("seq", "site", "device", "received_at", "hour_start",
                     to_units("temperature", 2).alias("_t"), to_units("humidity", 2).alias("_h"))
             .withColumn("day", F.to_date("hour_start")))
    valid = one_per_seq(valid)
    store.write_batch(valid, p["readings"], batch_id, ["day"])
    written = written_readings(spark, root, batch_id)
    if written is None:
        classified.unpersist()
        return
    touched = written.select("site", "device", "hour_start", "day").distinct()
    days = touched.groupBy("day").agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last")).collect()
    if days:
        # the span of hours lets the scan skip files of the same days that other batches wrote
        span = F.col("hour_start").between(min(r["first"] for r in days), max(r["last"] for r in days))
        readings = (spark.read.parquet(p["readings"])
                    .where(F.col("day").isin([r["day"] for r in days]) & (F.col("batch") <= batch_id) & span))
        once = one_per_seq(readings.drop("batch"))
        recomputed = (once.join(touched.drop("day"), ["site", "device", "hour_start"], "left_semi")
                      .groupBy("site", "device", "hour_start")
                      .agg(F.sum("_t").alias("_st"), F.sum("_h").alias("_sh"), F.count(F.lit(1)).alias("n_readings")))
        hourly = recomputed.select(
            "site", "device", "hour_start",
            rounded_mean_from_units(F.col("_st"), F.col("n_readings"), 2).alias("device_temperature"),
            rounded_mean_from_units(F.col("_sh"), F.col("n_readings"), 2).alias("device_humidity"),
            "n_readings")
        store.write_batch(hourly, p["hourly"], batch_id)
        store.snapshot_log(spark, p["hourly"], p["snapshots"], HOURLY_SCHEMA, HOURLY_KEY, batch_id, SNAPSHOT_EVERY)
    classified.unpersist()


def start_capture(messages: DataFrame, sites: DataFrame, root: str, checkpoint: str,
                  available_now: bool = True, after_batch: Callable[[int], None] | None = None) -> StreamingQuery:
    """Start the capture stream; ``messages`` is a streaming DataFrame of raw envelopes.

    ``after_batch`` is called with the number of each batch once it is stored.
    If it fails, the stream stops, and a restart takes that batch again.
    """
    sites_c = sites.cache()

    def run(batch, batch_id):
        process_batch(batch, batch_id, root, sites_c)
        if after_batch is not None:
            after_batch(batch_id)

    w = messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def written_readings(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """Valid readings of one stored batch; None if it had none."""
    path = _paths(root)["readings"]
    return store.read_batch(spark, path, batch_id) if store.exists(spark, f"{path}/batch={batch_id}") else None


def device_hours(spark: SparkSession, root: str) -> DataFrame:
    """Every stored (site, device, hour) from its latest batch."""
    return store.latest_per_key(hourly_log(spark, root), HOURLY_KEY)


def stored_hourly(spark: SparkSession, root: str, climate_hours: DataFrame) -> DataFrame:
    """The hourly table: each (site, device, hour) from its latest batch, with the climate known by now."""
    return hourly_with_climate(device_hours(spark, root), climate_hours)


def stored_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages, one per seq (its first batch)."""
    q = store.read_batches(spark, _paths(root)["quarantine"],
                           "seq bigint, site string, device string, received_at timestamp, reason string")
    return store.earliest_per_key(q, ["seq"]).select("seq", "site", "device", "received_at", "reason")
