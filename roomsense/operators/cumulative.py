"""Running sums over a sorted numeric column without sorting a whole group in one task.

Rows (already one per distinct value within each partition key) are placed in
range buckets that are monotone in the value: about 100 buckets per factor of
e in magnitude, from a logarithm, which Java guarantees to be semi-monotonic.
Bucket totals form a small table whose running offsets are joined back, and
only rows inside one bucket are sorted together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomsense.operators.keys import join_null_safe

_PER_E = 100


def monotone_bucket(x: Column) -> Column:
    """An integer non-decreasing in ``x``, finer near every magnitude; infinities have buckets of their own."""
    pos = F.lit(2_000_000) + F.floor(F.log(x) * F.lit(_PER_E))
    neg = F.lit(500_000) - F.floor(F.log(-x) * F.lit(_PER_E))
    infinite = float("inf")
    return (F.when(x == infinite, F.lit(10_000_000)).when(x == -infinite, F.lit(0)).when(x > 0, pos).when(x < 0, neg).otherwise(F.lit(1_000_000))).cast("bigint")


def running_sums(df: DataFrame, partition: Sequence[str], value: str, cols: Sequence[str],
                 descending: bool = False, prefix: str = "cum_") -> DataFrame:
    """Add ``cum_<c>``: sum of ``c`` over rows whose ``value`` is at or before this row's in sort order.

    ``df`` must hold one row per (partition, value).
    """
    b = monotone_bucket(F.col(value))
    keyed = df.withColumn("_b", -b if descending else b)
    totals = keyed.groupBy(*partition, "_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.partitionBy(*partition).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*partition, "_b", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                                for c in cols])
    order = F.col(value).desc() if descending else F.col(value).asc()
    inside = Window.partitionBy(*partition, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    joined = join_null_safe(keyed, offsets, [*partition, "_b"])
    return (joined.withColumns({f"{prefix}{c}": F.col(f"_o_{c}") + F.sum(c).over(inside) for c in cols})
            .drop("_b", *[f"_o_{c}" for c in cols]))
