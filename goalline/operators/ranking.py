"""Global row numbers without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are sorted with a range-partitioned ``orderBy`` instead; each
sorted partition numbers its own rows (``monotonically_increasing_id`` keeps
the partition in its upper bits and the row's place in the lower 33), and a
table of per-partition counts (one row per partition, so its size is bounded
by the partition count) gives every partition its starting offset.

The sorted rows are checkpointed first, so the counts and the numbering read
the same partitions even if an executor is lost in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_no") -> DataFrame:
    """``df`` with ``name`` = 1..n in ``order``, which must be a total order
    for the numbering to be deterministic."""
    spark = df.sparkSession
    from goalline.session import checkpoint_root
    checkpoint_root(spark)
    mid = F.monotonically_increasing_id()
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_part", F.shiftright(mid, _LOW_BITS))
                   .withColumn("_local", mid.bitwiseAND(F.lit((1 << _LOW_BITS) - 1)))
                   .checkpoint(eager=True))
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    numbered = sorted_rows.join(F.broadcast(offsets), "_part")
    return numbered.select(
        *df.columns,
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1).cast("long").alias(name))
