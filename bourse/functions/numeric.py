"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rint_cents(x: Column) -> Column:
    """Round a value already scaled by 100 to whole cents, half to even, and unscale.

    This is ``rint(x) / 100``: the NumPy rounding of prices, which differs from
    Spark's half-up ``round`` on exact half cents.
    """
    return F.rint(x) / F.lit(100.0)


def round_cents(x: Column) -> Column:
    """Round to two decimals the NumPy way: ``rint(100 * x) / 100``."""
    return rint_cents(F.lit(100.0) * x)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, null when the divisor is zero or null."""
    return F.when(den != 0, num / den)
