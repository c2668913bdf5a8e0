"""Cleaning and profiling of hourly history: first row per hour, hourly grids,
duplicate counts, null counts and summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.functions.time import HOUR_US


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str, cols: Sequence[str]) -> DataFrame:
    """Per ``keys``, the row with the smallest ``order_col`` (file order), via ``min_by``.

    ``dropDuplicates`` would keep an arbitrary row; ``min_by`` over a struct is
    deterministic and partially aggregated before the shuffle.
    """
    picked = F.min_by(F.struct(*[F.col(c) for c in (order_col, *cols)]), F.col(order_col)).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, "_first.*")


def hourly_grid(bounds: DataFrame, keys: Sequence[str], lo: str, hi: str, name: str = "hour_start") -> DataFrame:
    """One row per key and hour from ``lo`` to ``hi`` inclusive (hour steps from ``lo``)."""
    n_hours = ((F.unix_micros(F.col(hi)) - F.unix_micros(F.col(lo))) / F.lit(HOUR_US)).cast("bigint")
    return (bounds.select(*keys, lo, n_hours.alias("_n"))
            .select(*keys, lo, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n"))).alias("_i"))
            .select(*keys, F.timestamp_micros(F.unix_micros(F.col(lo)) + F.col("_i") * F.lit(HOUR_US)).alias(name)))


def resample_hourly(df: DataFrame, keys: Sequence[str], cols: Sequence[str], time_col: str = "hour_start",
                    mean: bool = True) -> DataFrame:
    """Regular hourly rows per key from its first to its last time; empty hours are null.

    With ``mean`` the values in an hour bin are averaged (nulls skipped);
    otherwise each bin must already hold at most one row.
    """
    bounds = df.groupBy(*keys).agg(F.min(time_col).alias("_lo"), F.max(time_col).alias("_hi"))
    grid = hourly_grid(bounds, keys, "_lo", "_hi", time_col)
    if mean:
        binned = (df.join(bounds.select(*keys, "_lo"), list(keys))
                  .withColumn(time_col, F.timestamp_micros(
                      F.unix_micros("_lo") + F.floor((F.unix_micros(time_col) - F.unix_micros("_lo")) / F.lit(HOUR_US))
                      .cast("bigint") * F.lit(HOUR_US)))
                  .groupBy(*keys, time_col).agg(*[F.avg(c).alias(c) for c in cols]))
    else:
        binned = df.select(*keys, time_col, *cols)
    return grid.join(binned, [*keys, time_col], "left")


def duplicate_counts(df: DataFrame, keys: Sequence[str], on: str) -> DataFrame:
    """``total_rows`` and ``extra_rows`` (rows beyond the first per value of ``on``; null is one value)."""
    per_value = df.groupBy(*keys, on).agg(F.count(F.lit(1)).alias("_n"))
    return (per_value.groupBy(*keys)
            .agg(F.sum("_n").alias("total_rows"), F.count(F.lit(1)).alias("_distinct"))
            .select(*keys, F.col("total_rows").cast("bigint"),
                    (F.col("total_rows") - F.col("_distinct")).cast("bigint").alias("extra_rows")))


def null_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: null_count and row_count, from a single aggregate pass."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', _null_{i}" for i, c in enumerate(cols))
    return agg.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_count)", "_rows as row_count")


def describe(df: DataFrame, cols: Sequence[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """count, mean, stddev (sample), min, quartiles and max per column, over non-null values.

    Exact quartiles use ``percentile`` (linear interpolation at ``(n - 1) p``);
    the approximate form uses ``percentile_approx`` with relative rank error
    ``1 / accuracy``, which is a streaming sketch and never materializes a group.
    """
    ps = [0.25, 0.5, 0.75]
    aggs = []
    for i, c in enumerate(cols):
        q = (F.percentile(c, F.array(*[F.lit(p) for p in ps])) if exact
             else F.percentile_approx(c, ps, accuracy))
        aggs += [F.count(c).alias(f"count_{i}"), F.avg(c).alias(f"mean_{i}"), F.stddev_samp(c).alias(f"std_{i}"),
                 F.min(c).alias(f"min_{i}"), q.alias(f"q_{i}"), F.max(c).alias(f"max_{i}")]
    wide = df.agg(*aggs)
    rows = ", ".join(
        f"'{c}', count_{i}, mean_{i}, std_{i}, min_{i}, q_{i}[0], q_{i}[1], q_{i}[2], max_{i}"
        for i, c in enumerate(cols))
    return wide.selectExpr(
        f"stack({len(cols)}, {rows}) as (measure, count, mean, stddev, min, q25, q50, q75, max)")
