"""Streaming validation: every rejected message lands once in the quarantine sink.

Each micro-batch writes its rejected messages under its batch id (replaced on
replay); the sink is read as the first batch of each seq, so a seq repeated in
a later batch, a restart or a replay never duplicates a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomsense.sources.messages import classify_messages, one_per_seq
from roomsense.streaming import store

SCHEMA = "seq bigint, site string, device string, received_at timestamp, reason string"


def start_quarantine(messages: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def run(batch, batch_id):
        rejected = one_per_seq(classify_messages(store.spread(batch)).where(F.col("reason").isNotNull())
                               .select("seq", "site", "device", "received_at", "reason"))
        store.write_batch(rejected, sink, batch_id)

    w = messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def stored_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    return store.earliest_per_key(store.read_batches(spark, sink, SCHEMA), ["seq"]).select(
        "seq", "site", "device", "received_at", "reason")
