"""Anomaly labels: three-sigma outliers, tail labels and seeded noise injection."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomsense.operators.ranking import hash_rank, seeded_hash


def sigma_labels(df: DataFrame, col: str, k: float = 3.0, name: str = "is_anomaly") -> DataFrame:
    """``col > mean + k * sample std`` over all rows (one-sided); all false with fewer than 2 rows."""
    stats = df.agg(F.avg(col).alias("m"), F.stddev_samp(col).alias("s")).first()
    m, s = stats["m"], stats["s"]
    if s is None or m is None or (isinstance(s, float) and math.isnan(s)):
        return df.withColumn(name, F.lit(False))
    return df.withColumn(name, F.coalesce(F.col(col) > F.lit(m + k * s), F.lit(False)))


def tail_labels(df: DataFrame, keys: Sequence[str], position: str = "position", fraction: float = 0.1,
                name: str = "is_anomaly") -> DataFrame:
    """Per series, the last floor(fraction n) rows by position are true."""
    w = Window.partitionBy(*keys)
    n = F.count(F.lit(1)).over(w)
    rank_from_end = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(position).desc()))
    return df.withColumn(name, rank_from_end <= F.floor(n * F.lit(fraction)))


def uniform01(seed: int, keys: Sequence[str]) -> Column:
    """A uniform draw in (0, 1) from a seeded 64-bit hash of the row key."""
    h = seeded_hash(seed, keys)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(2 ** 53))


def normal_draw(seed: int, keys: Sequence[str], mean: float, std: float) -> Column:
    """Normal(mean, std) by Box-Muller on two seeded uniforms."""
    u1 = uniform01(seed * 2 + 1, keys)
    u2 = uniform01(seed * 2 + 2, keys)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(mean) + F.lit(std) * z


def inject_anomalies(df: DataFrame, keys: Sequence[str], col: Column | str, fraction: float = 0.1,
                     mean: float = 5.0, std: float = 2.0, seed: int = 42, name: str = "is_anomaly",
                     target: str | None = None) -> DataFrame:
    """Exactly floor(fraction N) seeded rows get Normal(mean, std) noise added to ``col``.

    ``col`` is a column name, or an expression whose noisy value is written to ``target``.
    """
    ranked = hash_rank(df, seed, keys, name="_rank", with_total="_n")
    chosen = F.col("_rank") <= F.floor(F.col("_n") * F.lit(fraction))
    noise = normal_draw(seed, keys, mean, std)
    expr = F.col(col) if isinstance(col, str) else col
    out_name = target or col
    return (ranked.withColumn(out_name, F.when(chosen, expr + noise).otherwise(expr))
            .withColumn(name, chosen)
            .drop("_rank", "_n"))
