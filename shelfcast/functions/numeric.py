"""Numeric column helpers.

Rounding follows the half-to-even rule applied to the computed double
(scale, ``rint``, unscale), which is what array libraries do and what the
published figures use; Spark's ``round`` rounds half up on the decimal text
and would disagree on ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even(col: Column, digits: int = 0) -> Column:
    """Round a double to ``digits`` decimals, halves to even."""
    if digits == 0:
        return F.rint(col)
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def ratio_or(num: Column, den: Column, default: float) -> Column:
    """``num / den``, or ``default`` when either side is null or zero."""
    return F.coalesce(
        F.try_divide(F.nullif(num, F.lit(0.0)), F.nullif(den, F.lit(0.0))),
        F.lit(default),
    )
