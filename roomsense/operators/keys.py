"""Joins on keys that may be null (a null key is a value of its own)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = e if cond is None else cond & e
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
