"""Blocked Bloom filters of fixed size, built and tested with SQL functions.

A key picks one block of 32,768 bits and a few bits in it. The filter is a small
table of blocks, so Spark can build it with one aggregate and broadcast it: its
size depends on the number of blocks only, never on the number of keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalline.llm.storage import stored

BLOCK_BITS = 32768  # what one bitmap of bitmap_construct_agg holds
BLOCKS = 2048  # 4 KiB each: 8 MiB in all
PROBES = 2


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bit(key: Column, k: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(k)), F.lit(BLOCK_BITS)).cast("int")


def build(keys: DataFrame, key: str, blocks: int = BLOCKS, at_least: int = 1) -> DataFrame:
    """Blocks whose bits were hit by ``at_least`` rows; with 2, the bits of possibly repeated keys."""
    bits = F.array_distinct(F.array(*[_bit(F.col(key), k) for k in range(PROBES)]))
    hits = keys.select(_block(F.col(key), blocks).alias("__block"), F.explode(bits).alias("__bit"))
    often = hits.groupBy("__block", "__bit").count().where(F.col("count") >= at_least)
    return stored(often.groupBy("__block").agg(F.bitmap_construct_agg(F.col("__bit").cast("long")).alias("__bits")),
                  "bloom-filter")


def mark(rows: DataFrame, bitmaps: DataFrame, key: str, found: str, blocks: int = BLOCKS) -> DataFrame:
    """Add ``found``: false for keys that are certainly not in the filter, true for all others."""
    every = F.col("__bits").isNotNull()
    for k in range(PROBES):
        bit = _bit(F.col(key), k)
        byte = F.substring(F.col("__bits"), F.floor(bit / 8).cast("int") + 1, F.lit(1))
        every = every & (F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.pmod(bit, F.lit(8))) == 1)
    # A fixed number of blocks of 4 KiB, so the broadcast has a fixed bound.
    return (rows.withColumn("__block", _block(F.col(key), blocks)).join(F.broadcast(bitmaps), "__block", "left")
            .withColumn(found, F.coalesce(every, F.lit(False))).drop("__block", "__bits"))
