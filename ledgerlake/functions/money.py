"""Exact money arithmetic on decimal columns.

Amounts stay decimal end to end; Spark's ``round`` on decimals rounds half-up
(away from zero), which is the rounding used throughout the books.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T



def dec(col, precision: int = 28, scale: int = 2) -> Column:
    return F.col(col).cast(T.DecimalType(precision, scale)) if isinstance(col, str) else col.cast(
        T.DecimalType(precision, scale)
    )


def total(col) -> Column:
    """Sum as decimal(28,2) with 0 for an empty group."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(T.DecimalType(28, 2))


def zero_fill(col) -> Column:
    """Null as 0, as decimal(28,2) (not an aggregate)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0)).cast(T.DecimalType(28, 2))


def cents(col) -> Column:
    """Round half-up to cents, as decimal(28,2)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 2).cast(T.DecimalType(28, 2))


def nz(col) -> Column:
    """Null counts as zero."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0))


def magnitude_band(col) -> Column:
    """Signed binary order of magnitude of an amount, as a join key for range
    tests: 0 for |x| < 1, k for 2^(k-1) <= x < 2^k, and -k for the mirror
    image below -1. It never decreases as x grows, so every x in [low, high]
    falls in a band between ``magnitude_band(low)`` and ``magnitude_band(high)``."""
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    k = F.floor(F.log2(F.abs(c))).cast("int") + 1
    return F.when(F.abs(c) < 1, F.lit(0)).when(c > 0, k).otherwise(-k)


def magnitude_bands(low, high) -> Column:
    """Every band an amount between ``low`` and ``high`` can fall in (at most
    about 130 for the decimal range), empty when either end is null."""
    lo, hi = magnitude_band(low), magnitude_band(high)
    return F.when(lo.isNull() | hi.isNull() | (lo > hi), F.array().cast("array<int>")).otherwise(F.sequence(lo, hi))
