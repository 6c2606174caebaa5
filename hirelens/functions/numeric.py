"""Numeric helpers: half-to-even rounding and guarded division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int = 0) -> Column:
    """Round half to even the way NumPy and pandas do: scale, ``rint``,
    unscale. ``F.round`` rounds half up and ``F.bround`` rounds the decimal
    text, and both disagree with pandas on some binary fractions."""
    if digits == 0:
        return F.rint(col)
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100``, null when ``whole`` is zero or null."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def array_mean(values: Column) -> Column:
    """Mean of a numeric array, summed left to right; null when empty."""
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(values) > 0, total / F.size(values))
