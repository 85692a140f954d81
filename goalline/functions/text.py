"""Display text for report columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def signed(x: Column) -> Column:
    """``'+3'`` for a positive number, ``'0'`` or ``'-3'`` otherwise; NULL stays NULL."""
    return F.when(x > 0, F.concat(F.lit("+"), x.cast("string"))).otherwise(x.cast("string"))


def null_as_text(x: Column) -> Column:
    """The value as text, with NULL written as ``'null'``."""
    return F.coalesce(x.cast("string"), F.lit("null"))
