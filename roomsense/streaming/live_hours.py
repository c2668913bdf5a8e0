"""The live hourly table: every known device and hour of its site, silent hours included.

Two streams feed it, in any order of progress.  Messages go through the
capture stream's stores.  Each of their micro-batches also

1. gives numbers to devices heard for the first time and saves the registry;
2. moves on the span of hours known for each site;
3. stores an empty row for every known device in the hours that this closed.

Weather responses become samples and hourly outdoor means.  The table joins
these parts when it is read, a measured hour before an empty row, so late
readings and samples correct what was stored before.  What a batch needs to
know of earlier ones lies in numbered states.  A batch that is taken again
starts from the state before it, so it gives the same numbers again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomsense.functions.time import local_hour_start, local_month
from roomsense.operators.cleaning import hourly_grid
from roomsense.operators.hourly import hourly_climate_mean
from roomsense.sources.registry import HOURLY, csv_file_name, write_registry
from roomsense.sources.sites import with_site_offset
from roomsense.sources.weather_api import climate_samples
from roomsense.streaming import capture, store

KNOWN_SCHEMA = "site string, device string, device_number int, is_home boolean, csv_file string"
SPAN_SCHEMA = "site string, first timestamp, last timestamp"
SILENT_SCHEMA = "site string, device string, hour_start timestamp"
CLIMATE_SCHEMA = "site string, hour_start timestamp, climate_temperature double, climate_humidity double, n_samples bigint"


def _state(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame | None:
    """The newest state that a batch before ``before`` left behind."""
    upto = store.newest_snapshot(spark, path, before)
    return None if upto is None else spark.read.schema(schema).parquet(f"{path}/upto={upto}")


def registered(registry: DataFrame) -> DataFrame:
    """What is known before the first message: each registered device at its own site."""
    return registry.select("site", "device", "device_number", F.lit(True).alias("is_home"), "csv_file")


def newly_known(known: DataFrame, readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Devices at sites where they were not heard before, as rows of ``known``.

    A device that is new everywhere belongs to the site of its reading with the
    smallest ``seq``.  There new devices are numbered on from the highest
    number, in the order of those readings.
    """
    heard = readings.groupBy("site", "device").agg(F.min(F.struct("seq", "received_at")).alias("first")).join(known, ["site", "device"], "left_anti")
    numbered = known.where("is_home").select("device", "device_number", F.lit(None).cast("string").alias("home"), F.lit(None).cast("string").alias("csv_file"))
    new = (heard.join(numbered, "device", "left_anti").groupBy("device").agg(F.min(F.struct("first", "site")).alias("at"))
           .select("device", F.col("at.site").alias("site"), "at.first.seq", "at.first.received_at"))
    highest = known.where("is_home").groupBy("site").agg(F.max("device_number").alias("highest"))
    place = F.row_number().over(Window.partitionBy("site").orderBy("seq"))
    new = (with_site_offset(new, sites).join(highest, "site", "left")
           .withColumn("device_number", (F.coalesce("highest", F.lit(0)) + place).cast("int"))
           .select("device", "device_number", F.col("site").alias("home"), csv_file_name("device_number", local_month("received_at", "tz_offset")).alias("csv_file")))
    is_home = F.coalesce(F.col("site") == F.col("home"), F.lit(False))
    return (heard.join(numbered.unionByName(new), "device")
            .select("site", "device", "device_number", is_home.alias("is_home"), F.when(is_home, F.col("csv_file")).alias("csv_file")))


def closed_hours(known: DataFrame, new: DataFrame, before: DataFrame, now: DataFrame) -> DataFrame:
    """Hours that the step from span ``before`` to ``now`` closed, for each known device; for a ``new`` one all closed hours.

    A site's last hour is still open.
    """
    old = known.select("site", "device").join(before.select("site", F.col("first").alias("from"), F.col("last").alias("to")), "site", "left")
    pairs = old.unionByName(new.select("site", "device"), allowMissingColumns=True).join(now, "site")
    done_from, done_to = F.coalesce("from", "first"), F.coalesce("to", "first")
    gaps = F.explode(F.array(F.struct(F.col("first").alias("a"), done_from.alias("b")), F.struct(done_to.alias("a"), F.col("last").alias("b"))))
    gaps = pairs.select("site", "device", gaps.alias("gap")).where("gap.a < gap.b")
    bounds = gaps.select("site", "device", F.col("gap.a").alias("lo"), F.expr("gap.b - interval 1 hour").alias("hi"))
    return hourly_grid(bounds, ["site", "device"], "lo", "hi")


def process_messages(batch: DataFrame, batch_id: int, root: str, registry: DataFrame, sites: DataFrame) -> None:
    """Take one micro-batch of messages, which must come in the order of ``seq``."""
    capture.process_batch(batch, batch_id, root, sites)
    spark = batch.sparkSession
    readings = capture.written_readings(spark, root, batch_id)
    if readings is None:
        return
    known = _state(spark, f"{root}/known", KNOWN_SCHEMA, batch_id)
    known = registered(registry) if known is None else known
    new = newly_known(known, readings, sites).persist()
    before = _state(spark, f"{root}/spans", SPAN_SCHEMA, batch_id)
    before = spark.createDataFrame([], SPAN_SCHEMA) if before is None else before
    now = (before.unionByName(readings.select("site", F.col("hour_start").alias("first"), F.col("hour_start").alias("last")))
           .groupBy("site").agg(F.min("first").alias("first"), F.max("last").alias("last"))).persist()
    store.write_batch(closed_hours(known, new, before, now), f"{root}/silent", batch_id)
    if not new.isEmpty():
        known = known.unionByName(new)
        known.write.mode("overwrite").parquet(f"{root}/known/upto={batch_id}")
        write_registry(live_registry(spark, root, registry), f"{root}/devices.json")
    now.write.mode("overwrite").parquet(f"{root}/spans/upto={batch_id}")
    store.snapshot_log(spark, f"{root}/silent", f"{root}/silent_snapshots", SILENT_SCHEMA, capture.HOURLY_KEY, batch_id, capture.SNAPSHOT_EVERY)
    new.unpersist()
    now.unpersist()


def process_weather(batch: DataFrame, batch_id: int, root: str, sites: DataFrame) -> None:
    """Take one micro-batch of weather responses and renew the outdoor means of the hours that it touches."""
    spark, samples, hour = batch.sparkSession, f"{root}/samples", ["site", "hour_start"]
    parsed = with_site_offset(climate_samples(batch), sites).withColumn("hour_start", local_hour_start("polled_at", "tz_offset"))
    store.write_batch(parsed.drop("tz_offset").withColumn("day", F.to_date("hour_start")), samples, batch_id, ["day"])
    if not store.exists(spark, f"{samples}/batch={batch_id}"):
        return
    touched = store.read_batch(spark, samples, batch_id).select(*hour, "day").distinct()
    days = [r["day"] for r in touched.select("day").distinct().collect()]
    stored = spark.read.parquet(samples).where(F.col("day").isin(days) & (F.col("batch") <= batch_id))
    stored = stored.join(touched.drop("day"), hour, "left_semi").drop("batch", "day", "hour_start").distinct()
    store.write_batch(hourly_climate_mean(stored, sites), f"{root}/climate", batch_id)
    store.snapshot_log(spark, f"{root}/climate", f"{root}/climate_snapshots", CLIMATE_SCHEMA, hour, batch_id, capture.SNAPSHOT_EVERY)


def live_registry(spark: SparkSession, root: str, registry: DataFrame) -> DataFrame:
    """The saved registry with the devices that registered since."""
    known = _state(spark, f"{root}/known", KNOWN_SCHEMA)
    if known is None:
        return registry
    new = known.where("is_home").join(registry.select("device"), "device", "left_anti")
    return registry.unionByName(new.select("device", "site", "device_number", "csv_file", F.array().cast(HOURLY).alias("hourly")))


def live_hours(spark: SparkSession, root: str, registry: DataFrame) -> DataFrame:
    """One row per known device and hour of its site, the open hour included.

    Hours without readings have null means and ``n_readings`` 0.
    """
    measured = capture.device_hours(spark, root).drop("batch")
    known, spans = _state(spark, f"{root}/known", KNOWN_SCHEMA), _state(spark, f"{root}/spans", SPAN_SCHEMA)
    known = registered(registry) if known is None else known
    silent = store.read_log(spark, f"{root}/silent", f"{root}/silent_snapshots", SILENT_SCHEMA).drop("batch")
    if spans is not None:
        silent = silent.unionByName(known.join(spans, "site").select("site", "device", F.col("last").alias("hour_start")))
    silent = silent.distinct().join(measured, capture.HOURLY_KEY, "left_anti").withColumn("n_readings", F.lit(0).cast("long"))
    climate = store.latest_per_key(store.read_log(spark, f"{root}/climate", f"{root}/climate_snapshots", CLIMATE_SCHEMA), ["site", "hour_start"])
    return (measured.unionByName(silent, allowMissingColumns=True).join(known.select("site", "device", "device_number"), ["site", "device"])
            .join(climate.drop("batch", "n_samples"), ["site", "hour_start"], "left")
            .select(*capture.HOURLY_KEY, "device_number", "device_temperature", "device_humidity", "climate_temperature", "climate_humidity", "n_readings"))


def start_live_hours(messages: DataFrame, responses: DataFrame, registry: DataFrame, sites: DataFrame, root: str, available_now: bool = True,
                     after_batch: Callable[[int], None] | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start both streams; each continues from its checkpoint under ``root``.

    ``after_batch`` is called with the number of each batch of messages once it is stored.
    """

    def take_messages(batch, batch_id):
        process_messages(batch, batch_id, root, registry, sites)
        if after_batch is not None:
            after_batch(batch_id)

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    steps = ((messages, take_messages, "messages"), (responses, lambda batch, batch_id: process_weather(batch, batch_id, root, sites), "responses"))
    return tuple(stream.writeStream.foreachBatch(step).option("checkpointLocation", f"{root}/_checkpoint/{name}").trigger(**trigger).start()
                 for stream, step, name in steps)
