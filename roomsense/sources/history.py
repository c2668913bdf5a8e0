"""Stored hourly device files (one CSV per device and month) as typed rows.

The device is known only by its site and the number in the file name; times
are ISO text with 3 or 6 fraction digits and an offset with or without a
colon.  NaN measures become null on entry, because in Spark ``NaN > x`` is
true and NaN would otherwise leak into every comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.functions.numeric import nan_to_null

MEASURES = ("device_temperature", "device_humidity", "climate_temperature", "climate_humidity")

_ISO_FORMATS = (
    "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "yyyy-MM-dd'T'HH:mm:ss.SSSXX",
    "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXX",
)


def parse_iso_instant(col) -> Column:
    """ISO date-time with 3 or 6 fraction digits and ``+08:00`` or ``+0800``; null if unparsable."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in _ISO_FORMATS])


def device_number_from_file(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(c, r"device_(\d+)_temperature_data_", 1)
    return F.when(digits != "", digits.cast("int"))


def parse_history(history: DataFrame) -> DataFrame:
    """row_id, site, file_name, device_number, hour_start, the four measures (NaN as null) and any further columns."""
    further = [c for c in history.columns if c not in ("row_id", "site", "file_name", "time", *MEASURES)]
    return history.select(
        "row_id", "site", "file_name",
        device_number_from_file("file_name").alias("device_number"),
        parse_iso_instant("time").alias("hour_start"),
        *[nan_to_null(m).alias(m) for m in MEASURES], *further)
