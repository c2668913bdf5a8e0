"""History jobs: stored hourly device files to cleaned series, features, splits and labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.functions.time import local_wall_clock
from roomsense.operators import cleaning, labels, scaling, series, splits
from roomsense.operators.information import numeric_information
from roomsense.sources.history import MEASURES, parse_history
from roomsense.sources.sinks import stage
from roomsense.sources.sites import with_site_offset
from roomsense.sources.tables import read_table

ROW_KEY = ["site", "file_name", "hour_start"]
SERIES = ["site", "device_number"]
SERIES_ORDER = ["hour_start", "file_name"]


def _parsed(spark, base_dir) -> DataFrame:
    return parse_history(read_table(spark, base_dir, "hourly_history"))


def device_history_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored hourly rows with parsed instants, device numbers and NaN as null."""
    return _parsed(spark, base_dir)


def clean_history(parsed: DataFrame) -> DataFrame:
    """First row per file and hour, then an hourly grid per file with null rows for gaps."""
    rows = parsed.where(F.col("hour_start").isNotNull())
    first = cleaning.keep_first(rows, ["site", "file_name", "hour_start"], "row_id", ["device_number", *MEASURES])
    grid_keys = ["site", "file_name"]
    bounds = first.groupBy(*grid_keys).agg(F.min("hour_start").alias("_lo"), F.max("hour_start").alias("_hi"),
                                          F.first("device_number").alias("device_number"))
    grid = cleaning.hourly_grid(bounds, [*grid_keys, "device_number"], "_lo", "_hi")
    return (grid.join(first.drop("row_id", "device_number"), ROW_KEY, "left")
            .select("site", "file_name", "device_number", "hour_start", *MEASURES))


def device_history_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_history(_parsed(spark, base_dir))


def write_clean_history(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Store the cleaned series as Parquet in ``out_dir``, which must not exist yet."""
    device_history_clean(spark, base_dir).write.parquet(out_dir)


def duplicate_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and repeated hours per stored file."""
    return cleaning.duplicate_counts(_parsed(spark, base_dir), ["site", "file_name"], "hour_start")


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["hour_start", "device_number", *MEASURES]
    return cleaning.null_profile(_parsed(spark, base_dir), cols)


def describe_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.describe(_parsed(spark, base_dir), MEASURES, exact=True)


def approx_describe_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.describe(_parsed(spark, base_dir), MEASURES, exact=False)


def complete(cleaned: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for m in MEASURES:
        cond = cond & F.col(m).isNotNull()
    return cleaned.where(cond)


def complete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return complete(device_history_clean(spark, base_dir))


def difference_features(spark: SparkSession, base_dir: str) -> DataFrame:
    c = device_history_clean(spark, base_dir)
    return c.select(*ROW_KEY,
                    (F.col("climate_temperature") - F.col("device_temperature")).alias("temp_difference"),
                    (F.col("climate_humidity") - F.col("device_humidity")).alias("humidity_difference"))


def hour_of_day(df: DataFrame, sites: DataFrame, ts: str = "hour_start", name: str = "hour_of_day") -> DataFrame:
    out = with_site_offset(df, sites, "_off")
    return out.withColumn(name, F.hour(local_wall_clock(ts, "_off"))).drop("_off")


def detector_features(df: DataFrame) -> F.Column:
    """[device_temperature, device_humidity / 100, climate_temperature, climate_humidity / 100, hour_of_day]."""
    return F.array(F.col("device_temperature"), F.col("device_humidity") / 100.0,
                   F.col("climate_temperature"), F.col("climate_humidity") / 100.0,
                   F.col("hour_of_day").cast("double"))


def feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = hour_of_day(complete_rows(spark, base_dir), read_table(spark, base_dir, "sites"))
    return rows.select(*ROW_KEY, detector_features(rows).alias("features"))


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _parsed(spark, base_dir).where(F.col("hour_start").isNotNull())
    rows = with_site_offset(rows, read_table(spark, base_dir, "sites"), "_off")
    local = local_wall_clock("hour_start", "_off")
    return rows.select("row_id", "site", "hour_start", F.year(local).alias("year"), F.month(local).alias("month"),
                       F.dayofmonth(local).alias("day"), F.hour(local).alias("hour"), F.minute(local).alias("minute"))


def forward_fill_history(spark: SparkSession, base_dir: str) -> DataFrame:
    out = series.forward_fill(device_history_clean(spark, base_dir), MEASURES, SERIES, SERIES_ORDER)
    return out.select(*ROW_KEY, *MEASURES)


def backward_fill_history(spark: SparkSession, base_dir: str) -> DataFrame:
    out = series.backward_fill(device_history_clean(spark, base_dir), MEASURES, SERIES, SERIES_ORDER)
    return out.select(*ROW_KEY, *MEASURES)


def rolling_mean_history(spark: SparkSession, base_dir: str) -> DataFrame:
    out = series.rolling_mean(device_history_clean(spark, base_dir), MEASURES, 3, SERIES, SERIES_ORDER)
    return out.select(*ROW_KEY, *MEASURES)


def lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    out = series.lag_features(complete_rows(spark, base_dir), "device_temperature", 1, SERIES, SERIES_ORDER)
    return out.select(*ROW_KEY, "lag_1", "target")


def sequence_windows(spark: SparkSession, base_dir: str, length: int = 10) -> DataFrame:
    out = series.sequence_windows(complete_rows(spark, base_dir), MEASURES, "device_temperature", length,
                                  SERIES, SERIES_ORDER)
    return out.select(*ROW_KEY, "features", "target")


def earliest_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    out = series.first_rows(device_history_clean(spark, base_dir), 5, SERIES, SERIES_ORDER)
    return out.select("site", "device_number", F.col("position").cast("int"), "file_name", "hour_start", *MEASURES)


def resample_fill(parsed: DataFrame) -> DataFrame:
    """Hourly bins per series across files (means of non-null values), then forward-filled."""
    rows = parsed.where(F.col("hour_start").isNotNull() & F.col("device_number").isNotNull())
    binned = cleaning.resample_hourly(rows, SERIES, MEASURES, "hour_start", mean=True)
    filled = series.forward_fill(binned, MEASURES, SERIES, ["hour_start"])
    return filled.select(*SERIES, "hour_start", *MEASURES)


def resample_with_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    return resample_fill(_parsed(spark, base_dir))


def minmax_fit_apply(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = complete_rows(spark, base_dir)
    stats = scaling.fit_minmax(rows, MEASURES)
    return scaling.apply_minmax(rows, stats, MEASURES).select(*ROW_KEY, *MEASURES), stats


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    return minmax_fit_apply(spark, base_dir)[0]


def write_minmax_scale(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Store scaled rows in ``<out_dir>/rows`` and the fitted range of each measure in ``<out_dir>/ranges``.

    Neither folder may exist yet.  The ranges scale later rows alike and turn scaled values back.
    """
    rows, ranges = minmax_fit_apply(spark, base_dir)
    rows.write.parquet(f"{out_dir}/rows")
    ranges.write.parquet(f"{out_dir}/ranges")


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = complete_rows(spark, base_dir)
    stats = scaling.fit_standard(rows, MEASURES)
    return scaling.apply_standard(rows, stats, MEASURES).select(*ROW_KEY, *MEASURES)


def inverse_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    scaled, stats = minmax_fit_apply(spark, base_dir)
    return scaling.inverse_minmax(scaled, stats, MEASURES).select(*ROW_KEY, *MEASURES)


def chronological(df: DataFrame) -> DataFrame:
    return splits.chronological_split(df, SERIES, SERIES_ORDER)


def chronological_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return chronological(complete_rows(spark, base_dir)).select(*ROW_KEY, "position", "split")


def random_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return splits.random_split(complete_rows(spark, base_dir), ROW_KEY).select(*ROW_KEY, "split")


def sigma_labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.sigma_labels(complete_rows(spark, base_dir), "device_temperature")


def sigma_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return sigma_labelled(spark, base_dir).select(*ROW_KEY, "device_temperature", "is_anomaly")


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    lab = sigma_labelled(spark, base_dir)
    return splits.stratified_split(lab, ROW_KEY, "is_anomaly").select(*ROW_KEY, "is_anomaly", "split")


def assign_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    return splits.assign_folds(complete_rows(spark, base_dir), ROW_KEY).select(*ROW_KEY, "fold")


def tail_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    test = chronological(complete_rows(spark, base_dir)).where(F.col("split") == "test")
    return labels.tail_labels(test, SERIES).select(*ROW_KEY, "is_anomaly")


def inject_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    scaled = minmax_scale(spark, base_dir)
    return labels.inject_anomalies(scaled, ROW_KEY, "device_temperature").select(*ROW_KEY, *MEASURES, "is_anomaly")


def humidity_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The other measures by how much they tell about device humidity: their mutual information with it, in nats."""
    rows = stage(complete_rows(spark, base_dir).select(*MEASURES), "complete-rows")
    found = reduce(DataFrame.unionByName, (numeric_information(rows, m, "device_humidity").withColumn("feature", F.lit(m))
                                           for m in MEASURES if m != "device_humidity"))
    order = Window.orderBy(F.desc("mutual_information"), "feature")
    return found.select("feature", "mutual_information", F.row_number().over(order).alias("rank"))
