"""Train/validation/test splits and cross-validation folds.

Randomness is a hash of a seed and each row's key, so a split depends only on
the seed and the rows, never on partitioning or input order.  Sizes are exact:
ranks come from ``bucketed_rank`` and quotas from small count tables.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomsense.operators.ranking import hash_rank


def chronological_split(df: DataFrame, keys: Sequence[str], order: Sequence[str], train: float = 0.8,
                        validation: float = 0.2) -> DataFrame:
    """Per series: first floor(train N) rows train, the last floor(validation T) of those validate, rest test.

    Adds ``position`` (1-based) and ``split``.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    wn = Window.partitionBy(*keys)
    out = (df.withColumn("position", F.row_number().over(w))
           .withColumn("_n", F.count(F.lit(1)).over(wn)))
    n_train = F.floor(F.col("_n") * F.lit(train))
    n_val = F.floor(n_train * F.lit(validation))
    split = (F.when(F.col("position") > n_train, "test")
             .when(F.col("position") > n_train - n_val, "validation")
             .otherwise("train"))
    return out.withColumn("split", split).withColumn("position", F.col("position").cast("bigint")).drop("_n")


def random_split(df: DataFrame, keys: Sequence[str], test: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly ceil(test N) rows are 'test', chosen by the seeded hash order."""
    ranked = hash_rank(df, seed, keys, name="_rank", with_total="_n")
    n_test = F.ceil(F.col("_n") * F.lit(test))
    return (ranked.withColumn("split", F.when(F.col("_rank") <= n_test, "test").otherwise("train"))
            .drop("_rank", "_n"))


def stratified_split(df: DataFrame, keys: Sequence[str], label: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded split keeping label shares: each label gets floor or ceil of ``test`` times its count.

    Quotas use largest remainders so the total is exactly ceil(test N).
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_ln"))
    total_w = Window.partitionBy()
    base = F.floor(F.col("_ln") * F.lit(test))
    quotas = (counts.withColumn("_base", base)
              .withColumn("_rem", F.col("_ln") * F.lit(test) - F.col("_base"))
              .withColumn("_need", F.ceil(F.sum("_ln").over(total_w) * F.lit(test)) - F.sum("_base").over(total_w))
              .withColumn("_order", F.row_number().over(Window.orderBy(F.col("_rem").desc(), F.col(label).asc_nulls_first())))
              .withColumn("_quota", F.col("_base") + F.when(F.col("_order") <= F.col("_need"), 1).otherwise(0))
              .select(label, "_quota"))
    ranked = hash_rank(df, seed, keys, partition=[label], name="_rank")
    return (ranked.join(F.broadcast(quotas), [label], "left")
            .withColumn("split", F.when(F.col("_rank") <= F.col("_quota"), "test").otherwise("train"))
            .drop("_rank", "_quota"))


def assign_folds(df: DataFrame, keys: Sequence[str], k: int = 5, seed: int = 42) -> DataFrame:
    """Shuffled folds 0..k-1; the first N mod k folds get one extra row."""
    ranked = hash_rank(df, seed, keys, name="_rank")
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop("_rank")


def test_count(n: int, test: float) -> int:
    return math.ceil(n * test)
