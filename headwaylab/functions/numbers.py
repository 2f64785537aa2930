"""Numeric parsing and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a decimal number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.  Thousands separators do
# not read ("5,000" is missing, as in the study's own parsing).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE_PATTERN = r"^[+-]?[0-9]+$"
# Means are rounded to this many decimals before the half-even rounding so
# that summation order cannot move a value across a tie.
TIE_GUARD_DECIMALS = 9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_number(c: Column | str) -> Column:
    """Trimmed text read as a double; null when it does not read as a number."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def read_whole_number(c: Column | str) -> Column:
    """Trimmed text read as an int; null unless it is a whole number."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast("int"))


def round_half_even_multiple(c: Column | str, step: Column | float = 5) -> Column:
    """Nearest multiple of ``step``, ties to the even multiple (65/2 -> 30)."""
    unit = F.lit(step).cast("double")
    q = F.round(_col(c) / unit, TIE_GUARD_DECIMALS)
    return F.bround(q, 0) * unit


def max_listed_fare(c: Column | str, compare: str = "numeric") -> Column:
    """Highest fare in a hyphen-separated list such as ``4000-5000-6000``.

    ``compare="numeric"`` reads every item as a number and ignores items that
    do not read.  ``compare="text"`` picks the largest item in binary text
    order and reads only that one, as the study's code did (so
    ``9000-10000`` gives 9000).
    """
    items = F.split(_col(c), "-")
    if compare == "numeric":
        return F.array_max(F.transform(items, read_number))
    if compare == "text":
        return read_number(F.array_max(items))
    raise ValueError(f"compare must be 'numeric' or 'text', not {compare!r}")


def hour_label(c: Column | str) -> Column:
    """Clock label for a start hour: 9 -> ``9:00``; null stays null."""
    return F.concat(_col(c).cast("int").cast("string"), F.lit(":00"))
