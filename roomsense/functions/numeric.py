"""Exact rounding and text-to-number parsing.

Measures are compared across engines, so means are computed exactly in
integer units and rounded half away from zero on the decimal value, not on
the nearest binary double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round2(col) -> Column:
    """Round to 2 decimals, halves away from zero on the written decimal."""
    return F.round(_c(col), 2)


def to_units(col, scale: int) -> Column:
    """Exact integer count of ``10**-scale`` units of a double's decimal value."""
    return (_c(col).cast(f"decimal(38,{scale})") * F.lit(10 ** scale)).cast("bigint")


def rounded_mean_from_units(sum_units: Column, n: Column, scale: int) -> Column:
    """Mean of values given as a sum of ``10**-scale`` units, to 2 decimals, halves away from zero.

    ``hundredths = (2|S| + n k) div (2 n k)`` with ``k = 10^(scale-2)`` and the
    sign of S restored.  Integer division keeps it exact for any count.
    """
    k = F.lit(10 ** (scale - 2)).cast("bigint")
    n = n.cast("bigint")
    num = F.abs(sum_units) * 2 + n * k
    den = n * k * 2
    q = _int_div(num, den)
    signed = F.when(sum_units < 0, -q).otherwise(q)
    return F.when(n > 0, signed.cast("double") / F.lit(100.0))


def _int_div(a: Column, b: Column) -> Column:
    """Integer division of non-negative bigints (truncating, exact)."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def parse_signed_decimal_before(col, unit_regex: str) -> Column:
    """The signed decimal immediately before a unit (``-3.5 °C`` gives -3.5)."""
    text = F.regexp_replace(_c(col), "\u00a0", " ")
    num = F.regexp_extract(text, rf"^\s*([+-]?\d+(?:\.\d+)?)\s*{unit_regex}\s*$", 1)
    return F.when(num != "", num.cast("double"))


def parse_temperature_text(col) -> Column:
    """``28 °C`` (space may be U+00A0) to 28.0; null for ``N/A`` or junk."""
    return parse_signed_decimal_before(col, "°C")


def parse_percent_fraction(col) -> Column:
    """``84%`` to 0.84; null if not a percentage."""
    v = parse_signed_decimal_before(col, "%")
    return v / F.lit(100.0)


def first_number(col) -> Column:
    """A plain signed decimal, the whole trimmed field; null otherwise."""
    t = F.trim(F.regexp_replace(_c(col), "\u00a0", " "))
    num = F.regexp_extract(t, r"^([+-]?\d+(?:\.\d+)?)$", 1)
    return F.when(num != "", num.cast("double"))


def nan_to_null(col) -> Column:
    c = _c(col)
    return F.when(~F.isnan(c), c)
