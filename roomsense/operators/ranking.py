"""Exact global ranks without a single-partition window.

A window with no PARTITION BY sorts every row in one task.  Instead rows are
placed in range buckets that are monotone in the sort order, counted per
bucket (a table of at most ``n_buckets`` rows per partition key), and the
running bucket offsets are joined back.  Each row's rank is its bucket's
offset plus its row number inside the bucket, so the sort is spread over
``n_buckets`` tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 12


def seeded_hash(seed: int, keys: Sequence[str]) -> Column:
    """A 64-bit hash of the seed and the row's key columns; the same on any partitioning."""
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def hash_bucket(h: Column, bits: int = HASH_BUCKET_BITS) -> Column:
    """Top ``bits`` bits of a signed 64-bit hash, as an unsigned bucket number.

    The sign bit is part of the bucket, so within a bucket signed order equals
    unsigned order, and buckets are monotone in unsigned hash order.
    """
    return F.shiftrightunsigned(h, 64 - bits).cast("int")


def bucketed_rank(df: DataFrame, bucket: Column, order: Sequence[Column], partition: Sequence[str] = (),
                  name: str = "rank", with_total: str | None = None) -> DataFrame:
    """Add a 1-based exact rank by (bucket, *order) within ``partition``.

    ``bucket`` must be non-decreasing in the sort order.  The bucket-count
    table is bounded by the number of distinct buckets per partition key.
    """
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy(*partition, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    w = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_bn").over(w), F.lit(0)))
    if with_total:
        wt = Window.partitionBy(*partition)
        offsets = offsets.withColumn(with_total, F.sum("_bn").over(wt))
    offsets = offsets.drop("_bn")
    inner = Window.partitionBy(*partition, "_bucket").orderBy(*order)
    ranked = (keyed.join(F.broadcast(offsets), [*partition, "_bucket"])
              .withColumn(name, F.col("_offset") + F.row_number().over(inner))
              .drop("_bucket", "_offset"))
    return ranked


def hash_rank(df: DataFrame, seed: int, keys: Sequence[str], partition: Sequence[str] = (),
              name: str = "rank", with_total: str | None = None) -> DataFrame:
    """Seeded shuffled order: rank rows by the hash of (seed, keys), ties by the keys."""
    h = seeded_hash(seed, keys)
    keyed = df.withColumn("_h", h)
    out = bucketed_rank(keyed, hash_bucket(F.col("_h")), [F.col("_h"), *[F.col(k) for k in keys]],
                        partition, name, with_total)
    return out.drop("_h")
