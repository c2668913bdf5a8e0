"""Per-series window operators.

A series is one device's rows, ordered by time.  Windows are always
partitioned by the series key, so each device sorts in its own task; none of
these runs an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES_KEYS = ("site", "device_number")
SERIES_ORDER = ("hour_start", "file_name")


def series_window(keys: Sequence[str] = SERIES_KEYS, order: Sequence[str] = SERIES_ORDER, descending=False):
    cols = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    return Window.partitionBy(*keys).orderBy(*cols)


def forward_fill(df: DataFrame, cols: Sequence[str], keys=SERIES_KEYS, order=SERIES_ORDER) -> DataFrame:
    """Carry the last non-null value forward without limit; leading nulls stay."""
    w = series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def backward_fill(df: DataFrame, cols: Sequence[str], keys=SERIES_KEYS, order=SERIES_ORDER) -> DataFrame:
    """Fill from the next non-null value; trailing nulls stay.

    Runs as a forward fill over the reversed order, which keeps the frame
    running (linear) instead of an unbounded-following frame.
    """
    w = series_window(keys, order, descending=True).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def rolling_mean(df: DataFrame, cols: Sequence[str], n: int = 3, keys=SERIES_KEYS, order=SERIES_ORDER) -> DataFrame:
    """Trailing mean over ``n`` rows; null unless all ``n`` rows exist and are non-null."""
    w = series_window(keys, order).rowsBetween(1 - n, Window.currentRow)
    return df.withColumns({c: F.when(F.count(c).over(w) == n, F.avg(c).over(w)) for c in cols})


def lag_features(df: DataFrame, col: str, look_back: int = 1, keys=SERIES_KEYS, order=SERIES_ORDER) -> DataFrame:
    """``lag_1 .. lag_k`` of ``col`` and ``target``; rows without ``look_back`` predecessors are dropped."""
    w = series_window(keys, order)
    out = df.withColumn("_pos", F.row_number().over(w))
    out = out.withColumns({f"lag_{i}": F.lag(col, i).over(w) for i in range(1, look_back + 1)})
    return out.where(F.col("_pos") > look_back).withColumn("target", F.col(col)).drop("_pos")


def sequence_windows(df: DataFrame, features: Sequence[str], target: str, length: int = 10,
                     keys=SERIES_KEYS, order=SERIES_ORDER) -> DataFrame:
    """The previous ``length`` rows' feature vectors (oldest first) and this row's target."""
    w = series_window(keys, order)
    vec = F.array(*[F.col(c).cast("double") for c in features])
    out = df.withColumn("_vec", vec).withColumn("_pos", F.row_number().over(w))
    frame = w.rowsBetween(-length, -1)
    out = out.withColumn("features", F.collect_list("_vec").over(frame))
    return (out.where(F.col("_pos") > length)
            .withColumn("target", F.col(target))
            .drop("_vec", "_pos"))


def first_rows(df: DataFrame, n: int = 5, keys=SERIES_KEYS, order=SERIES_ORDER) -> DataFrame:
    """The first ``n`` rows of each series with their 1-based ``position``."""
    w = series_window(keys, order)
    return df.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
