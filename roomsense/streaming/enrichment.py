"""Cached climate enrichment, the live monitor's view of outdoor weather.

Each site holds one cached climate pair and the time of its last successful
refresh.  A reading at time t attempts a refresh when none has succeeded yet
or t is more than ten minutes after the last success; the attempt looks at
the site's latest stored response at or before t and succeeds only if that
response is a climate sample.  The rule depends on reading order, so it is a
per-site sequential fold.

Per micro-batch: readings (one per new seq) get their latest response by the
bucketed as-of join, are grouped by site, and each site's rows are folded in
(received_at, seq) order in ``applyInPandas`` starting from the state the
previous batch saved.  Output rows and the new per-site state are written
together under the batch id, so a replayed batch reproduces both.  A site's work in a
batch is bounded by the trigger size, never by the whole stream.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomsense.operators.asof import asof_join
from roomsense.sources.messages import classify_messages, one_per_seq
from roomsense.streaming import store

REFRESH_US = 10 * 60 * 1_000_000
ROW_SCHEMA = ("seq bigint, site string, device string, received_at timestamp, temperature double, "
              "humidity double, climate_temperature double, climate_humidity double, refreshed boolean")
STATE_SCHEMA = "site string, cached_temperature double, cached_humidity double, last_success timestamp"
_OUT_SCHEMA = (f"kind string, {ROW_SCHEMA}, cached_temperature double, cached_humidity double, "
               "last_success timestamp")


def fold_site(pdf: pd.DataFrame) -> pd.DataFrame:
    """Apply the refresh rule to one site's rows (sorted here by received_at, seq)."""
    pdf = pdf.sort_values(["received_at", "seq"], kind="mergesort")
    first = pdf.iloc[0]
    cached_t, cached_h = first["s_temperature"], first["s_humidity"]
    last = first["s_last_success"]
    last_us = None if pd.isna(last) else pd.Timestamp(last).value // 1000
    # only readings with a sample at hand can refresh: jump from each success to the first one past the wait
    able = np.flatnonzero(pdf["r_is_sample"].eq(True))
    times = pdf["received_at"].to_numpy()[able].astype("datetime64[us]").astype("int64")
    successes, i = [], 0 if last_us is None else np.searchsorted(times, last_us + REFRESH_US, "right")
    while i < len(able):
        successes.append(able[i])
        last_us = int(times[i])
        i = np.searchsorted(times, last_us + REFRESH_US, "right")
    refreshed = np.zeros(len(pdf), bool)
    refreshed[successes] = True
    held = np.cumsum(refreshed)
    temps, hums = (np.concatenate(([cached], pdf[c].to_numpy(float)[refreshed]))[held]
                   for cached, c in ((cached_t, "r_temperature"), (cached_h, "r_humidity")))
    rows = pd.DataFrame({
        "kind": "row", "seq": pdf["seq"].to_numpy(), "site": pdf["site"].to_numpy(),
        "device": pdf["device"].to_numpy(), "received_at": pdf["received_at"].to_numpy(),
        "temperature": pdf["temperature"].to_numpy(), "humidity": pdf["humidity"].to_numpy(),
        "climate_temperature": temps, "climate_humidity": hums, "refreshed": refreshed})
    state = pd.DataFrame({
        "kind": ["state"], "site": [first["site"]], "cached_temperature": temps[-1:], "cached_humidity": hums[-1:],
        "last_success": [pd.NaT if last_us is None else pd.Timestamp(last_us * 1000)]})
    return pd.concat([rows, state], ignore_index=True)


def enrich_batch(readings: DataFrame, responses: DataFrame, state: DataFrame) -> DataFrame:
    """Fold one batch of readings into the per-site cache; returns rows and new state (``kind``)."""
    latest = asof_join(readings, responses.select(
        "site", "polled_at", "response_id", F.col("climate_temperature").alias("temperature_r"),
        F.col("climate_humidity").alias("humidity_r"), F.col("is_sample").alias("is_sample_r")), prefix="r_")
    latest = latest.select("seq", "site", "device", "received_at", "temperature", "humidity",
                           F.col("r_temperature_r").alias("r_temperature"), F.col("r_humidity_r").alias("r_humidity"),
                           F.col("r_is_sample_r").alias("r_is_sample"))
    with_state = latest.join(state.select("site", F.col("cached_temperature").alias("s_temperature"),
                                          F.col("cached_humidity").alias("s_humidity"),
                                          F.col("last_success").alias("s_last_success")), "site", "left")
    return with_state.groupBy("site").applyInPandas(fold_site, _OUT_SCHEMA)


def _stored(spark: SparkSession, root: str, kind: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows (``row``) or site states (``state``) of all batches, or of those before ``before``."""
    stored = store.read_batches(spark, f"{root}/enriched", _OUT_SCHEMA, before)
    return stored.where(F.col("kind") == kind).select(*_names(schema), "batch")


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def previous_state(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    return store.latest_per_key(_stored(spark, root, "state", STATE_SCHEMA, batch_id), ["site"]).select(*_names(STATE_SCHEMA))


def new_readings(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Valid readings of the batch, one per seq, minus seqs already enriched by earlier batches."""
    valid = one_per_seq(classify_messages(batch).where(F.col("reason").isNull())
                        .select("seq", "site", "device", "received_at", "temperature", "humidity"))
    return valid.join(_stored(spark, root, "row", ROW_SCHEMA, batch_id).select("seq"), "seq", "left_anti")


def process_batch(batch: DataFrame, batch_id: int, root: str, responses: DataFrame) -> DataFrame:
    """Enrich one micro-batch and store its rows and state under ``batch_id``; returns the rows."""
    spark = batch.sparkSession
    readings = new_readings(spark, root, store.spread(batch), batch_id)
    # one write for both: they come from the same pass over the readings
    store.write_batch(enrich_batch(readings, responses, previous_state(spark, root, batch_id)), f"{root}/enriched", batch_id, ["kind"])
    return _stored(spark, root, "row", ROW_SCHEMA).where(F.col("batch") == batch_id).drop("batch")


def start_enrichment(messages: DataFrame, responses: DataFrame, root: str, checkpoint: str,
                     on_rows=None, available_now: bool = True) -> StreamingQuery:
    """Start the enrichment stream; ``on_rows(rows, batch_id)`` continues with each batch's rows."""
    resp = responses.cache()

    def run(batch, batch_id):
        rows = process_batch(batch, batch_id, root, resp)
        if on_rows is not None:
            on_rows(rows, batch_id)

    w = messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def stored_rows(spark: SparkSession, root: str) -> DataFrame:
    return store.first_stored(_stored(spark, root, "row", ROW_SCHEMA), "seq").select(*_names(ROW_SCHEMA))
