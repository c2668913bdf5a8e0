"""Merging newly captured hourly rows into stored hourly rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.functions.numeric import rounded_mean_from_units, to_units

KEY = ["site", "device_number", "hour_start"]
DEVICE = ["device_temperature", "device_humidity"]
CLIMATE = ["climate_temperature", "climate_humidity"]
MODES = ("weighted", "blend", "replace")
_SCALE = 4


def merged_value(old: Column, new: Column, n_new: Column, mode: str, n_old: int | Column = 1) -> Column:
    """One device mean under a merge rule, rounded to 2 decimals (halves away from zero).

    weighted: (old n_old + new n_new) / (n_old + n_new); blend: (old n_new + new) / (n_new + 1),
    the capture process's original formula; replace: new.  A null side yields the other.
    Computed in exact integer units.
    """
    o, nw, n = to_units(old, _SCALE), to_units(new, _SCALE), n_new.cast("bigint")
    if mode == "weighted":
        val = rounded_mean_from_units(o * n_old + nw * n, n + n_old, _SCALE)
    elif mode == "blend":
        val = rounded_mean_from_units(o * n + nw, n + 1, _SCALE)
    elif mode == "replace":
        val = new
    else:
        raise ValueError(f"unknown merge mode {mode!r}")
    return F.when(old.isNull(), new).when(new.isNull(), old).otherwise(val)


def upsert_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Full outer merge on (site, device_number, hour_start) with the replace rule.

    Device means take the incoming values; each climate mean takes the incoming
    value unless it is null.  ``source`` tells where each row came from.
    Re-applying the same incoming rows to the result changes nothing.
    """
    s = stored.select(*KEY, *[F.col(c).alias(f"s_{c}") for c in DEVICE + CLIMATE], F.lit(True).alias("_s"))
    i = incoming.select(*KEY, *[F.col(c).alias(f"i_{c}") for c in DEVICE + CLIMATE], F.lit(True).alias("_i"))
    j = s.join(i, KEY, "full_outer")
    both = F.col("_s").isNotNull() & F.col("_i").isNotNull()
    cols = {}
    for c in DEVICE:
        cols[c] = F.when(F.col("_i").isNotNull(), F.col(f"i_{c}")).otherwise(F.col(f"s_{c}"))
    for c in CLIMATE:
        cols[c] = F.when(F.col("_i").isNotNull(), F.coalesce(F.col(f"i_{c}"), F.col(f"s_{c}"))) \
            .otherwise(F.col(f"s_{c}"))
    source = F.when(both, "merged").when(F.col("_i").isNotNull(), "incoming").otherwise("stored")
    return j.select(*KEY, *[cols[c].alias(c) for c in DEVICE + CLIMATE], source.alias("source"))


def merge_modes(stored: DataFrame, incoming: DataFrame, modes=MODES) -> DataFrame:
    """Rows present on both sides, once per mode; incoming carries ``n_readings``."""
    s = stored.select(*KEY, *[F.col(c).alias(f"s_{c}") for c in DEVICE + CLIMATE])
    i = incoming.select(*KEY, "n_readings", *[F.col(c).alias(f"i_{c}") for c in DEVICE + CLIMATE])
    j = s.join(i, KEY)
    out = None
    for m in modes:
        sel = j.select(*KEY, F.lit(m).alias("mode"),
                       *[merged_value(F.col(f"s_{c}"), F.col(f"i_{c}"), F.col("n_readings"), m).alias(c)
                         for c in DEVICE],
                       *[F.coalesce(F.col(f"i_{c}"), F.col(f"s_{c}")).alias(c) for c in CLIMATE])
        out = sel if out is None else out.unionByName(sel)
    return out
