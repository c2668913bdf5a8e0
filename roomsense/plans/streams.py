"""Streaming jobs wired end to end.  Each takes a streaming DataFrame of raw
message envelopes (any source with the ``sensor_messages`` schema), runs until
the available input is processed, and returns the stored result.  On a
cluster, ``available_now=False`` keeps them running with a processing-time
trigger instead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomsense.operators.hourly import hourly_climate_mean
from roomsense.sources.weather_api import climate_samples, parse_weather_responses
from roomsense.streaming import capture, enrichment, live_hours, monitor, quarantine, windows


def run_capture_stream(spark: SparkSession, messages: DataFrame, responses: DataFrame, sites: DataFrame,
                       root: str) -> DataFrame:
    q = capture.start_capture(messages, sites, root, f"{root}/_checkpoint")
    q.awaitTermination()
    return capture.stored_hourly(spark, root, hourly_climate_mean(climate_samples(responses), sites))


def run_live_hours(spark: SparkSession, messages: DataFrame, responses: DataFrame, registry: DataFrame, sites: DataFrame, root: str) -> DataFrame:
    """Messages and weather, both as streams, to hourly rows of every known device."""
    for q in live_hours.start_live_hours(messages, responses, registry, sites, root):
        q.awaitTermination()
    return live_hours.live_hours(spark, root, registry)


def run_quarantine_stream(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    q = quarantine.start_quarantine(messages, f"{root}/quarantine", f"{root}/_checkpoint")
    q.awaitTermination()
    return quarantine.stored_quarantine(spark, f"{root}/quarantine")


def run_enrichment_stream(spark: SparkSession, messages: DataFrame, responses: DataFrame, root: str,
                          on_rows=None) -> DataFrame:
    parsed = parse_weather_responses(responses)
    q = enrichment.start_enrichment(messages, parsed, root, f"{root}/_checkpoint", on_rows)
    q.awaitTermination()
    return enrichment.stored_rows(spark, root)


def run_live_monitor(spark: SparkSession, messages: DataFrame, responses: DataFrame, sites: DataFrame,
                     model, root: str) -> DataFrame:
    sites_c = sites.cache()

    def on_rows(rows, batch_id):
        monitor.process_batch(rows, batch_id, root, model, sites_c)

    run_enrichment_stream(spark, messages, responses, root, on_rows)
    return monitor.stored_scores(spark, root)


def run_hourly_windows(spark: SparkSession, messages: DataFrame, responses: DataFrame, sites: DataFrame,
                       root: str, delay: str = "6 hours") -> DataFrame:
    climate = hourly_climate_mean(climate_samples(responses), sites)
    out = windows.hourly_windows(messages, sites, climate, delay)
    q = (out.writeStream.outputMode("append").format("parquet").option("path", f"{root}/hourly")
         .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(out.schema).parquet(f"{root}/hourly")
