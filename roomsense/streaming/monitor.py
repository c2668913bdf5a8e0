"""Live monitor: score each enriched reading with the saved autoencoder and raise alerts.

Features per reading are device temperature, device humidity / 100, climate
temperature, climate humidity / 100 and the local hour, scaled with the saved
scaler; the score is the mean absolute reconstruction error and a reading is
anomalous when it exceeds the threshold (0.35 by default, strictly).  Without
climate the score is null with reason ``no_climate`` rather than "normal".
Running alert counts per device continue across batches from stored state.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.functions.time import local_wall_clock
from roomsense.models.artifacts import SavedDetector
from roomsense.operators.keys import join_null_safe
from roomsense.sources.sinks import stage
from roomsense.sources.sites import with_site_offset
from roomsense.streaming import store

LIVE_THRESHOLD = 0.35
#: Readings that pass through the network together; their values stay in the processor's cache.
SCORED_AT_ONCE = 1024
SCORE_SCHEMA = ("seq bigint, site string, device string, received_at timestamp, score double, is_anomaly boolean, "
                "reason string, alert_count bigint")
OUT_COLUMNS = ["seq", "site", "device", "received_at", "score", "is_anomaly", "reason", "alert_count"]


def score_readings(spark: SparkSession, enriched: DataFrame, model: SavedDetector, sites: DataFrame,
                   threshold: float = LIVE_THRESHOLD) -> DataFrame:
    """seq, site, device, received_at, score, is_anomaly, reason for every enriched reading."""
    rows = with_site_offset(enriched, sites, "_off")
    rows = rows.withColumn("_hour", F.hour(local_wall_clock("received_at", "_off")).cast("double"))
    feats = [F.col("temperature"), F.col("humidity") / 100.0, F.col("climate_temperature"),
             F.col("climate_humidity") / 100.0, F.col("_hour")]
    bc = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def reconstruction_error(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        saved = bc.value
        for part in parts:
            x = np.column_stack([column.to_numpy(dtype=float) for column in part])
            score = np.full(len(x), np.nan)
            ok = np.flatnonzero(~np.isnan(x).any(axis=1))
            for few in np.split(ok, range(SCORED_AT_ONCE, len(ok), SCORED_AT_ONCE)):
                xs = (x[few] - saved.low) / saved.divisor
                score[few] = np.abs(saved.network.apply(xs[:, None]) - xs).mean(axis=1)
            yield pd.Series(score)

    scored = rows.withColumn("score", reconstruction_error(*feats))
    has_climate = F.col("climate_temperature").isNotNull() & F.col("climate_humidity").isNotNull()
    score = F.when(has_climate & ~F.isnan("score"), F.col("score"))
    return scored.select("seq", "site", "device", "received_at", score.alias("score"),
                         F.when(score.isNotNull(), score > F.lit(threshold)).alias("is_anomaly"),
                         F.when(~has_climate, F.lit("no_climate")).alias("reason"))


#: What a drill's made-up reading reports in place of the measured values.
DRILL_READING = {"temperature": 99.0, "humidity": 62.6}


def alarm_drill(enriched: DataFrame, model: SavedDetector, sites: DataFrame, threshold: float = LIVE_THRESHOLD) -> DataFrame:
    """Scores of each device's last reading as it is and with ``DRILL_READING``, and whether that would raise the alarm.

    Nothing is stored: neither readings nor alerts know of the drill.
    """
    spark = enriched.sparkSession
    # the latest times come first, as a plain maximum: only readings at those times are compared as a whole
    latest = enriched.groupBy("site", "device").agg(F.max("received_at").alias("received_at"))
    latest = join_null_safe(enriched, latest, ["site", "device", "received_at"])
    last = stage(latest.groupBy("site", "device").agg(F.max_by(F.struct(*enriched.columns), F.struct("received_at", "seq")).alias("last")).select("last.*"), "last-readings")
    normal = score_readings(spark, last, model, sites, threshold)
    spike = score_readings(spark, last.withColumns({name: F.lit(value) for name, value in DRILL_READING.items()}), model, sites, threshold)
    return normal.select("seq", "site", "device", "received_at", F.col("score").alias("normal_score")).join(
        spike.select("seq", F.col("score").alias("spike_score"), F.col("is_anomaly").alias("is_detected")), "seq")


def running_count(rows: DataFrame, condition: Column, name: str) -> DataFrame:
    """Add how many rows of the device satisfy ``condition`` up to and including each row, in (received_at, seq) order.

    A busy device is not sorted in one task: rows are counted per device and
    minute, the running offsets of that small table are joined back, and only
    the rows of one device-minute are ordered together.
    """
    minute = F.floor(F.unix_micros("received_at") / F.lit(60_000_000)).cast("bigint")
    keyed = rows.withColumns({"_flag": F.coalesce(condition, F.lit(False)).cast("long"), "_m": minute})
    totals = keyed.groupBy("device", "_m").agg(F.sum("_flag").alias("_t"))
    before = Window.partitionBy("device").orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("device", "_m", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_o"))
    inside = Window.partitionBy("device", "_m").orderBy("received_at", "seq").rowsBetween(Window.unboundedPreceding, 0)
    running = join_null_safe(keyed, offsets, ["device", "_m"])
    return running.withColumn(name, F.col("_o") + F.sum("_flag").over(inside)).drop("_flag", "_m", "_o")


def with_alert_counts(scored: DataFrame, prior: DataFrame) -> DataFrame:
    """Running count of anomalous readings per device in (received_at, seq) order, after ``prior`` counts."""
    return (running_count(scored, F.col("is_anomaly"), "_run").join(prior.select("device", F.col("alert_count").alias("_prior")), "device", "left")
            .withColumn("alert_count", F.coalesce(F.col("_prior"), F.lit(0)) + F.col("_run"))
            .select(*OUT_COLUMNS))


def incidents(scores: DataFrame) -> DataFrame:
    """Unbroken runs of anomalous readings per device, from all scores stored so far.

    A run ends with the device's next normal reading; readings without a score
    are passed over.  Order is by (received_at, seq), so a late reading joins or
    splits runs as if it had come in time, and open runs go on after a restart.
    """
    scores = stage(scores.where("is_anomaly is not null").select("seq", "site", "device", "received_at", "score", "is_anomaly"), "judged-readings")
    judged = running_count(scores, ~F.col("is_anomaly"), "normal_before")
    runs = judged.where("is_anomaly").groupBy("device", "normal_before").agg(
        F.min_by(F.struct("seq", "site"), F.struct("received_at", "seq")).alias("first"), F.min("received_at").alias("started_at"),
        F.max("received_at").alias("ended_at"), F.count("*").alias("n_readings"), F.max("score").alias("peak_score"))
    normal = scores.groupBy("device").agg(F.count_if(~F.col("is_anomaly")).alias("normal"))
    return join_null_safe(runs, normal, ["device"]).select(
        F.col("first.seq").alias("first_seq"), "first.site", "device", "started_at", "ended_at", "n_readings", "peak_score",
        (F.col("normal_before") == F.col("normal")).alias("is_open"))


def _paths(root):
    return {"scored": f"{root}/monitor", "alerts": f"{root}/alerts", "counts": f"{root}/alert_counts"}


def process_batch(rows: DataFrame, batch_id: int, root: str, model: SavedDetector, sites: DataFrame) -> None:
    spark = rows.sparkSession
    p = _paths(root)
    prior = store.latest_per_key(store.read_batches(spark, p["counts"], "device string, alert_count bigint",
                                                    before=batch_id), ["device"])
    scored = score_readings(spark, rows, model, sites).persist()  # read twice by the running counts
    scored.count()  # fills the cache first: both reads start together, and each would wait for the other's rows
    store.write_batch(with_alert_counts(scored, prior), p["scored"], batch_id)
    scored.unpersist()
    out = store.read_batches(spark, p["scored"], SCORE_SCHEMA).where(F.col("batch") == batch_id).drop("batch")
    store.write_batch(out.where("is_anomaly").select("seq", "device", "received_at", "score"), p["alerts"], batch_id)
    counts = out.groupBy("device").agg(F.max("alert_count").alias("alert_count"))
    counts = counts.unionByName(prior.select("device", "alert_count").join(counts.select("device"), "device",
                                                                           "left_anti"))
    store.write_batch(counts, p["counts"], batch_id)


def stored_scores(spark: SparkSession, root: str) -> DataFrame:
    rows = store.read_batches(spark, _paths(root)["scored"], SCORE_SCHEMA)
    return store.first_stored(rows, "seq").select(*OUT_COLUMNS)
