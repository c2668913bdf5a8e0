"""As-of join: each reading gets the latest climate sample of its site at or before it.

Spark has no as-of join.  Instead of sorting all readings of a site together
(one hot site would land in one task), each sample is turned into its
validity interval ``[polled_at, next polled_at)`` with a window over samples
only, the interval is exploded into the hour buckets it covers, and readings
join it on (site, hour bucket) with a range condition.  Every reading meets at
most one interval; adaptive execution splits a skewed (site, hour) partition
of readings while the small interval side is replicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomsense.functions.time import HOUR_US


def _bucket(us):
    return F.floor(us / F.lit(HOUR_US)).cast("bigint")


def sample_intervals(samples: DataFrame, horizon: DataFrame) -> DataFrame:
    """Validity interval of each site's sample; the last one runs to the site's horizon.

    ``samples``: site, polled_at, response_id and value columns.
    ``horizon``: site, _end (an instant after the last reading of the site).
    """
    latest = (samples.groupBy("site", "polled_at")
              .agg(F.max_by(F.struct(*[c for c in samples.columns if c not in ("site", "polled_at")]),
                            "response_id").alias("_s"))
              .select("site", "polled_at", "_s.*"))
    w = Window.partitionBy("site").orderBy("polled_at")
    iv = (latest.withColumn("_next", F.lead("polled_at").over(w))
          .join(horizon, "site", "left")
          .withColumn("_until", F.coalesce(F.col("_next"), F.col("_end")))
          .where(F.col("_until").isNotNull() & (F.col("_until") > F.col("polled_at"))))
    lo = _bucket(F.unix_micros("polled_at"))
    hi = _bucket(F.unix_micros("_until") - 1)
    return (iv.withColumn("_bucket", F.explode(F.sequence(lo, hi)))
            .drop("_next", "_end"))


def asof_join(readings: DataFrame, samples: DataFrame, time_col: str = "received_at",
              prefix: str = "") -> DataFrame:
    """Left as-of join of readings to samples by site; ties on polled_at go to the greatest response_id."""
    horizon = readings.groupBy("site").agg((F.max(time_col) + F.expr("INTERVAL 1 MICROSECOND")).alias("_end"))
    iv = sample_intervals(samples, horizon)
    value_cols = [c for c in iv.columns if c not in ("site", "_bucket", "_until")]
    right = iv.select(F.col("site").alias("_site"), F.col("_bucket").alias("_rb"), "_until",
                      *[F.col(c).alias(prefix + c) for c in value_cols])
    left = readings.withColumn("_lb", _bucket(F.unix_micros(time_col)))
    cond = ((left["site"] == right["_site"]) & (left["_lb"] == right["_rb"])
            & (right[prefix + "polled_at"] <= left[time_col]) & (left[time_col] < right["_until"]))
    return left.join(right, cond, "left").drop("_site", "_rb", "_lb", "_until")
