"""Capture jobs: raw sensor messages and weather responses to hourly tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.functions.numeric import round2, rounded_mean_from_units, to_units
from roomsense.functions.time import format_local_iso_millis, local_date, local_hour_start, local_month
from roomsense.operators import cleaning
from roomsense.operators.asof import asof_join
from roomsense.operators.hourly import hourly_climate_mean as climate_hours
from roomsense.operators.hourly import hourly_device_mean, hourly_with_climate
from roomsense.operators.merge import merge_modes, upsert_rows
from roomsense.sources.history import MEASURES, parse_history
from roomsense.sources.messages import distinct_valid_readings, one_per_seq, quarantine, valid_readings
from roomsense.sources.registry import HOURLY, csv_file_name, sync_registry, write_registry
from roomsense.sources.sinks import single_writer, stage, table_exists, write_partitioned, write_table
from roomsense.sources.sites import with_site_offset
from roomsense.sources.tables import read_table
from roomsense.sources.weather_api import climate_samples, parse_weather_responses


def staged_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid readings (seq may repeat) validated once and written to the shared checkpoint folder.

    Jobs that need the readings for several results read this table instead of
    parsing every payload again; the write also cuts the lineage.
    """
    return stage(valid_readings(read_table(spark, base_dir, "sensor_messages")), "valid-readings")


def capture_from_readings(spark: SparkSession, base_dir: str, readings: DataFrame) -> DataFrame:
    sites = read_table(spark, base_dir, "sites")
    devices = hourly_device_mean(readings, sites)
    climate = climate_hours(climate_samples(read_table(spark, base_dir, "weather_responses")), sites)
    return hourly_with_climate(devices, climate)


def registry_from_readings(spark: SparkSession, base_dir: str, readings: DataFrame) -> DataFrame:
    return sync_registry(read_table(spark, base_dir, "device_registry"), one_per_seq(readings),
                         read_table(spark, base_dir, "sites"))


def hourly_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indoor means per device and local hour next to the site's outdoor means for that hour."""
    messages = read_table(spark, base_dir, "sensor_messages")
    responses = read_table(spark, base_dir, "weather_responses")
    sites = read_table(spark, base_dir, "sites")
    devices = hourly_device_mean(valid_readings(messages), sites)
    climate = climate_hours(climate_samples(responses), sites)
    return hourly_with_climate(devices, climate)


def message_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct rejected message with the first reason it fails."""
    return quarantine(read_table(spark, base_dir, "sensor_messages"))


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected messages per site, local day and reason, with distinct devices affected."""
    q = quarantine(read_table(spark, base_dir, "sensor_messages"))
    q = with_site_offset(q, read_table(spark, base_dir, "sites"))
    return (q.withColumn("day", local_date("received_at", "tz_offset"))
            .groupBy("site", "day", "reason")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("device").alias("devices")))


def weather_api_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored API response parsed into a climate sample or an error message."""
    return parse_weather_responses(read_table(spark, base_dir, "weather_responses"))


def hourly_climate_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outdoor climate means per site and local hour."""
    samples = climate_samples(read_table(spark, base_dir, "weather_responses"))
    return climate_hours(samples, read_table(spark, base_dir, "sites"))


def asof_climate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct valid reading with its site's latest climate sample at or before it."""
    readings = distinct_valid_readings(read_table(spark, base_dir, "sensor_messages"))
    samples = climate_samples(read_table(spark, base_dir, "weather_responses"))
    joined = asof_join(readings, samples)
    return joined.select("seq", "site", "device", "received_at", "temperature", "humidity",
                         "climate_temperature", "climate_humidity",
                         F.col("polled_at").alias("climate_polled_at"))


def hourly_with_gaps(readings: DataFrame, registry: DataFrame, sites: DataFrame) -> DataFrame:
    """Hourly means for every known device and every hour of its site's capture span.

    Known devices are the registered ones plus every device with a valid reading;
    hours without readings give all-null means and ``n_readings`` 0.
    """
    means = hourly_device_mean(readings, sites)
    span = means.groupBy("site").agg(F.min("hour_start").alias("_lo"), F.max("hour_start").alias("_hi"))
    known = (registry.select("device", "site")
             .unionByName(means.select("device", "site"))
             .distinct())
    grid = cleaning.hourly_grid(known.join(span, "site"), ["site", "device"], "_lo", "_hi")
    return (grid.join(means.withColumnRenamed("n_readings", "_n"),
                      ["site", "device", "hour_start"], "left")
            .select("site", "device", "hour_start", "device_temperature", "device_humidity",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_readings")))


def hourly_capture_with_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = staged_readings(spark, base_dir)
    return hourly_with_gaps(readings, read_table(spark, base_dir, "device_registry"),
                            read_table(spark, base_dir, "sites"))


def registry_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored registry with unseen devices registered after each site's highest number."""
    readings = distinct_valid_readings(read_table(spark, base_dir, "sensor_messages"))
    return sync_registry(read_table(spark, base_dir, "device_registry"), readings,
                         read_table(spark, base_dir, "sites"))


def with_device_numbers(hourly: DataFrame, registry: DataFrame) -> DataFrame:
    return hourly.join(registry.select("device", "device_number"), "device", "left")


def export_rows(hourly: DataFrame, registry: DataFrame, sites: DataFrame) -> DataFrame:
    """Hourly rows in the stored file layout: file per device and local month, local ISO time."""
    rows = with_site_offset(with_device_numbers(hourly, registry), sites, "_off")
    return rows.select(
        "site",
        csv_file_name("device_number", local_month("hour_start", "_off")).alias("file_name"),
        format_local_iso_millis("hour_start", "_off").alias("time"),
        "device_temperature", "device_humidity", "climate_temperature", "climate_humidity")


def hourly_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = staged_readings(spark, base_dir)
    hourly = capture_from_readings(spark, base_dir, readings)
    return export_rows(hourly, registry_from_readings(spark, base_dir, readings), read_table(spark, base_dir, "sites"))


def write_hourly_csv(rows: DataFrame, out_dir: str) -> None:
    """One CSV with header per site and file name; only touched files are rewritten."""
    write_partitioned(rows, out_dir, ["site", "file_name"], fmt="csv", one_file_per_partition=True, order=["time"])


def stored_hourly(history: DataFrame) -> DataFrame:
    """Stored history as (site, device_number, hour_start) rows, first row per key in file order.

    A time or device number that cannot be read is null, and such rows stay too.
    """
    return cleaning.keep_first(parse_history(history), ["site", "device_number", "hour_start"], "row_id", list(MEASURES)) \
        .drop("row_id")


def incoming_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = staged_readings(spark, base_dir)
    return with_device_numbers(capture_from_readings(spark, base_dir, readings),
                               registry_from_readings(spark, base_dir, readings))


def hourly_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored history merged with newly captured hours, one row per device number and hour."""
    stored = stored_hourly(read_table(spark, base_dir, "hourly_history"))
    return upsert_rows(stored, incoming_hourly(spark, base_dir))


def hourly_merge_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours on both sides merged under each rule: weighted, blend and replace."""
    stored = stored_hourly(read_table(spark, base_dir, "hourly_history"))
    return merge_modes(stored, incoming_hourly(spark, base_dir))


def upsert_into_table(spark: SparkSession, table_path: str, incoming: DataFrame, sites: DataFrame) -> None:
    """Merge incoming hourly rows into a month-partitioned Parquet table.

    Only months present in ``incoming`` are read, merged, staged and replaced.
    Running it twice with the same rows leaves the table unchanged.
    """
    inc = with_site_offset(incoming, sites, "_off").withColumn("month", local_month("hour_start", "_off")).drop("_off")
    with single_writer(spark, table_path):
        if table_exists(spark, table_path + "/_SUCCESS"):
            months = [r["month"] for r in inc.select("month").distinct().collect()]
            stored = spark.read.parquet(table_path).where(F.col("month").isin(months))
        else:
            stored = inc.limit(0)
        merged = upsert_rows(stored.drop("month", "source"), inc.drop("month"))
        merged = with_site_offset(merged, sites, "_off").withColumn("month", local_month("hour_start", "_off")) \
            .drop("_off")
        staged = stage(merged, "hourly-upsert-stage")
        write_partitioned(staged, table_path, ["month"])


def write_capture_outputs(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """The whole batch capture job: quarantine, registry, hourly table by month and CSV exports."""
    sites = read_table(spark, base_dir, "sites")
    write_table(message_quarantine(spark, base_dir), f"{out_dir}/quarantine")
    readings = staged_readings(spark, base_dir)
    registry = stage(registry_from_readings(spark, base_dir, readings), "registry")
    write_registry(registry.drop("is_new"), f"{out_dir}/devices.json")
    hourly = stage(capture_from_readings(spark, base_dir, readings), "hourly")
    monthly = with_site_offset(hourly, sites, "_off").withColumn("month", local_month("hour_start", "_off"))
    write_partitioned(monthly.drop("_off"), f"{out_dir}/hourly", ["month"])
    write_hourly_csv(export_rows(hourly, registry, sites), f"{out_dir}/csv")


def buffered_readings(registry: DataFrame) -> DataFrame:
    """The registry's saved readings of an unfinished hour, rounded like valid ones; those without any value are left out."""
    def value(name):
        return F.when(F.abs(f"r.{name}") < float("inf"), round2(f"r.{name}")).alias(name)

    return (registry.select("site", "device", F.explode("hourly").alias("r")).select("site", "device", value("temperature"), value("humidity"))
            .where("temperature is not null or humidity is not null"))


def resume_buffered_hours(registry: DataFrame, readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Hourly means in which the readings saved at shutdown count too.

    Saved readings carry no time.  All devices of a site resume in the hour that
    is current at the restart, which is the site's first with a valid reading.
    ``readings`` are valid and distinct.  Buffers of sites without any fold nothing.
    """
    live = (with_site_offset(readings, sites).withColumn("hour_start", local_hour_start("received_at", "tz_offset"))
            .select("site", "device", "hour_start", "temperature", "humidity", F.lit(0).alias("saved")))
    resumed = live.groupBy("site").agg(F.min("hour_start").alias("hour_start"))
    both = live.unionByName(buffered_readings(registry).join(resumed, "site").withColumn("saved", F.lit(1)))
    sums = both.groupBy("site", "device", "hour_start").agg(
        *(f(to_units(c, 2)).alias(f"{name}_{c}") for c in ("temperature", "humidity") for name, f in (("sum", F.sum), ("n", F.count))),
        F.count_if(F.col("saved") == 0).alias("n_readings"), F.sum("saved").alias("n_buffered"))
    means = [rounded_mean_from_units(F.col(f"sum_{c}"), F.col(f"n_{c}"), 2).alias(f"device_{c}") for c in ("temperature", "humidity")]
    return sums.select("site", "device", "hour_start", *means, "n_readings", "n_buffered")


def registry_after_resume(registry: DataFrame, readings: DataFrame) -> DataFrame:
    """The registry with the buffers emptied whose readings were folded into an hour."""
    folded = buffered_readings(registry).select("device").distinct().withColumn("has_values", F.lit(True))
    live = readings.select("site").distinct().withColumn("is_live", F.lit(True))
    joined = registry.join(folded, "device", "left").join(live, "site", "left")
    emptied = F.when(F.col("has_values") & F.col("is_live"), F.array().cast(HOURLY)).otherwise(F.col("hourly"))
    return joined.withColumn("hourly", emptied).select(registry.columns)


def buffered_hour_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every captured hour, with the readings saved at shutdown folded into the one in which capture resumes."""
    readings = distinct_valid_readings(read_table(spark, base_dir, "sensor_messages"))
    return resume_buffered_hours(read_table(spark, base_dir, "device_registry"), readings,
                                 read_table(spark, base_dir, "sites"))


def write_buffered_hour_resume(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Store the resumed hours in ``<out_dir>/hourly`` and the registry, its folded buffers emptied, in ``<out_dir>/devices.json``."""
    readings = stage(distinct_valid_readings(read_table(spark, base_dir, "sensor_messages")), "valid-readings")
    registry = read_table(spark, base_dir, "device_registry")
    resume_buffered_hours(registry, readings, read_table(spark, base_dir, "sites")).write.parquet(f"{out_dir}/hourly")
    write_registry(registry_after_resume(registry, readings), f"{out_dir}/devices.json")
