"""Site dimension: each building's fixed UTC offset.

Sites are few compared with readings (one row per building), so the join that
attaches offsets is left to Spark's size-checked broadcast; adaptive execution
falls back to a skew-aware shuffle join if the table ever outgrows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.functions.time import DEFAULT_OFFSET


def site_offsets(sites: DataFrame) -> DataFrame:
    return sites.select("site", F.col("tz_offset").alias("_site_offset"))


def with_site_offset(df: DataFrame, sites: DataFrame, name: str = "tz_offset",
                     default: str = DEFAULT_OFFSET) -> DataFrame:
    """Attach the site's ``tz_offset`` (``default`` for sites without a row)."""
    return (df.join(site_offsets(sites), "site", "left")
            .withColumn(name, F.coalesce(F.col("_site_offset"), F.lit(default)))
            .drop("_site_offset"))
