"""Rounding and ratios with fixed, engine-independent semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, places: int) -> Column:
    """``round(x * 10^places) / 10^places`` with halves away from zero.

    Scaling first (rather than ``round(x, places)`` on the decimal value)
    makes 201/200 give 1.0 at two places, as the scaled double 100.49999...
    rounds down.
    """
    scale = float(10 ** places)
    return F.round(x.cast("double") * F.lit(scale), 0) / F.lit(scale)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def whole_percent(rate: Column) -> Column:
    """``floor(rate * 100 + 0.5)`` as a long, from an already rounded rate."""
    return F.floor(rate * F.lit(100.0) + F.lit(0.5)).cast("long")
