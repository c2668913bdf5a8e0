"""Feature scaling with fitted statistics kept as a one-row table.

The fit is one aggregate pass producing one row per measure; applying it
uses the fitted numbers as literals, so scaling is a map-only projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_minmax(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per measure: ``measure, min, max``."""
    wide = df.agg(*[F.min(c).alias(f"min_{i}") for i, c in enumerate(cols)],
                  *[F.max(c).alias(f"max_{i}") for i, c in enumerate(cols)])
    rows = ", ".join(f"'{c}', min_{i}, max_{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {rows}) as (measure, min, max)")


def fit_standard(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per measure: ``measure, mean, std`` (population deviation)."""
    wide = df.agg(*[F.avg(c).alias(f"mean_{i}") for i, c in enumerate(cols)],
                  *[F.stddev_pop(c).alias(f"std_{i}") for i, c in enumerate(cols)])
    rows = ", ".join(f"'{c}', mean_{i}, std_{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {rows}) as (measure, mean, std)")


def stats_dict(stats: DataFrame) -> dict[str, dict[str, float]]:
    """The fitted statistics as ``{measure: {field: value}}``.

    A fitted scaler is one row per measure (a handful of numbers), so it is
    read back like an MLlib model's parameters and applied as literals; the
    data itself is never shuffled or joined.
    """
    out = {}
    for row in stats.collect():
        d = row.asDict()
        out[d.pop("measure")] = d
    return out


def _range(lo, hi):
    return 1.0 if hi is None or lo is None or hi == lo else hi - lo


def apply_minmax(df: DataFrame, stats: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(x - min) / (max - min), divisor 1 when max equals min; not clipped."""
    st = stats_dict(stats)
    return df.withColumns({c: (F.col(c) - F.lit(st[c]["min"])) / F.lit(_range(st[c]["min"], st[c]["max"]))
                           for c in cols})


def inverse_minmax(df: DataFrame, stats: DataFrame, cols: Sequence[str]) -> DataFrame:
    """x = scaled * (max - min) + min, with the same divisor rule."""
    st = stats_dict(stats)
    return df.withColumns({c: F.col(c) * F.lit(_range(st[c]["min"], st[c]["max"])) + F.lit(st[c]["min"])
                           for c in cols})


def apply_standard(df: DataFrame, stats: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(x - mean) / std, with a deviation of 0 replaced by 1."""
    st = stats_dict(stats)
    def sd(c):
        v = st[c]["std"]
        return 1.0 if v is None or v == 0 else v
    return df.withColumns({c: (F.col(c) - F.lit(st[c]["mean"])) / F.lit(sd(c)) for c in cols})
