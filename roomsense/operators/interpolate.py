"""Linear interpolation of irregular samples onto a regular time grid.

Grid points and samples of one site are unioned and ordered by time; the
previous and next non-null samples come from running ``last``/``first`` over
that order (the backward one over the reversed order, so frames stay linear).
Weather samples per site are few (hourly), so a site fits one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomsense.functions.time import MINUTE_US, floor_to_slot


def interpolate_grid(samples: DataFrame, key: str, time_col: str, cols: Sequence[str],
                     minutes: int = 15, slot_name: str = "slot") -> DataFrame:
    """One row per key and grid slot from the first to the last sample's floored slot.

    At an anchor time the anchor's value is used, between anchors the value is
    linear in time, before the first anchor null, after the last the last value.
    Anchors are samples taken exactly at a slot; others only widen the grid.
    Samples sharing a time are averaged first.
    """
    step = minutes * MINUTE_US
    s = samples.where(F.col(time_col).isNotNull()).groupBy(key, time_col).agg(*[F.avg(c).alias(c) for c in cols])
    bounds = s.groupBy(key).agg(floor_to_slot(F.min(time_col), minutes).alias("_lo"),
                                floor_to_slot(F.max(time_col), minutes).alias("_hi"))
    n = ((F.unix_micros("_hi") - F.unix_micros("_lo")) / F.lit(step)).cast("bigint")
    grid = bounds.select(key, "_lo", F.explode(F.sequence(F.lit(0).cast("bigint"), n)).alias("_i")) \
        .select(key, F.timestamp_micros(F.unix_micros("_lo") + F.col("_i") * F.lit(step)).alias(time_col),
                F.lit(1).alias("_grid"))
    anchors = s.where(F.pmod(F.unix_micros(time_col), F.lit(step)) == 0).select(key, time_col, *cols, F.lit(0).alias("_grid"))
    both = anchors.unionByName(grid, allowMissingColumns=True)
    fwd = Window.partitionBy(key).orderBy(F.col(time_col), F.col("_grid")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bwd = Window.partitionBy(key).orderBy(F.col(time_col).desc(), F.col("_grid")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    us = F.unix_micros(time_col)
    for c in cols:
        pt = F.when(F.col(c).isNotNull(), us)
        both = both.withColumn(f"_pv_{c}", F.last(F.when(F.col(c).isNotNull(), F.struct(pt.alias("t"), F.col(c).alias("v"))),
                                                   ignorenulls=True).over(fwd))
        both = both.withColumn(f"_nx_{c}", F.last(F.when(F.col(c).isNotNull(), F.struct(pt.alias("t"), F.col(c).alias("v"))),
                                                   ignorenulls=True).over(bwd))
    out = both.where(F.col("_grid") == 1)
    vals = {}
    for c in cols:
        pv, nx = F.col(f"_pv_{c}"), F.col(f"_nx_{c}")
        frac = (us - pv["t"]) / (nx["t"] - pv["t"])
        vals[c] = (F.when(pv.isNull(), F.lit(None).cast("double"))
                   .when(pv["t"] == us, pv["v"])
                   .when(nx.isNull(), pv["v"])
                   .otherwise(pv["v"] + (nx["v"] - pv["v"]) * frac))
    return out.select(key, F.col(time_col).alias(slot_name), *[vals[c].alias(c) for c in cols])
