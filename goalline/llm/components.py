"""Connected components of a link table, computed with joins and aggregates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalline.llm.storage import stored

LINKS_AT_ONCE = 1 << 20  # that a task joins in memory before any are shuffled


def stars(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every id to the smallest id of its class, for the classes that these links form."""
    ids, place = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = place[:len(u)], place[len(u):]
    label = np.arange(len(ids))
    while (label[a] != label[b]).any():
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        np.minimum.at(label, high, low)
        while (label != label[label]).any():
            label = label[label]
    tied = label != np.arange(len(ids))
    return ids[tied], ids[label[tied]]


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def joined(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        found = stars(*(np.concatenate([np.asarray(b.column(k)) for b in held]) for k in (0, 1)))
        return pa.RecordBatch.from_arrays([*map(pa.array, found)], ["u", "v"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= LINKS_AT_ONCE:
            yield joined(held)
            held = []
    if held:
        yield joined(held)


def _settled(edges: DataFrame) -> bool:
    """Whether every id has one smaller neighbour at most, which itself has none."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("id"), F.col("v").alias("to")),
                                          F.struct(F.col("v").alias("id"), F.lit(None).cast("long").alias("to")))).alias("e"))
    loose = (ends.groupBy("e.id").agg(F.min("e.to").alias("low"), F.max("e.to").alias("high"),
                                      F.bool_or(F.col("e.to").isNull()).alias("centre"))
             .select(F.col("low").isNotNull() & (F.col("centre") | (F.col("low") != F.col("high"))).alias("loose")))
    return not loose.toDF("loose").agg(F.bool_or("loose")).first()[0]


def connected(links: DataFrame) -> DataFrame:
    """Classes (id, class_id) of the ids linked by columns ``a`` and ``b``.

    The class id is the smallest id of the class. Every task first joins the links
    it reads, which shortens most chains before anything is shuffled. Each pass then
    hangs all smaller neighbours of an id onto the smallest of them, which joins them,
    and all larger neighbours onto the smallest neighbour. It ends when every class is
    a star around its smallest id. Every pass is stored, and only one truth value
    reaches the driver.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u > v").mapInArrow(_local_stars, "u long, v long"), "links")
    while not _settled(edges):
        smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
        joined = edges.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(joined.unionByName(smallest.withColumnRenamed("m", "v")).distinct(), "links")
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("m"))
        edges = stored(edges.join(nearest, "v").select("u", F.least("v", "m").alias("v")).distinct(), "links")
    return (edges.select(F.explode(F.array(F.struct(F.col("u").alias("id"), F.col("v").alias("class_id")),
                                           F.struct(F.col("v").alias("id"), F.col("v").alias("class_id")))).alias("e"))
            .select("e.*").distinct())
