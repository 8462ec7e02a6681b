"""Numeric helpers that pin down rounding and number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or scientific number, optionally signed.  Words such as
# "NaN" or "Infinity" and suffixes such as "10km" or "10d" do not match.
DECIMAL_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def round_half_even(c: Column, scale: int) -> Column:
    """Round exact decimal halves to the even digit (0.45 -> 0.4, 0.85 -> 0.8)."""
    return F.bround(c, scale)


def parse_decimal(text: Column) -> Column:
    """Read a trimmed text as a finite double; NULL when it is not a number."""
    finite = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(~F.isnan(finite) & (F.abs(finite) < F.lit(float("inf"))), finite)
