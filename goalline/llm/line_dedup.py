"""Near-duplicate lines, removed by an exact set-similarity join.

A line is the set of its words, ordered from rare to common. Two sets of Jaccard
similarity t or more must share a word among their first few, so only these are
joined. Sizes, positions and a 128-bit sketch of each set rule out nearly all other
pairs before any text is read again.

One earlier line is enough to remove a line. So each set first meets two others with
the same anchor, and only sets without a match there go through the full join: the
number of compared pairs grows with the lines, not with the square of their variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalline.llm import bloom
from goalline.llm.shingles import PRIME, mix, small_batches, word_hashes
from goalline.llm.storage import stored

COUNTERS = 1 << 18
RUN = 1 << 20  # lines sorted at once
PARTS = 3  # in which words are joined, one after the other, so that a third of the word index is on disk at once
ANCHORS, ANCHOR_WORDS = 4, 3  # a set of similarity 0.8 shares one of 4 anchors of 3 words with a chance of 0.94
COMPARED_BYTES = 1 << 20  # of later lines that are compared at once
LINE_SET = ("id long, line int, size int, print long, sketch long, sketch_more long, anchors array<long>, "
            "first array<long>")


def word_counts(docs: DataFrame) -> np.ndarray:
    """How often words occur in all texts of column ``text``, in hashed counters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, texts in small_batches(batch.column(0)):
                found += np.bincount((word_hashes(texts)[0] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["counter", "n"])

    # A fixed number of counters reaches the driver, whatever the size of the corpus.
    got = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[got["counter"].to_numpy(np.int64)] = got["n"]
    return counts


def least_shared(size: np.ndarray, similarity: float) -> np.ndarray:
    """Words a set must share with any set that is similar enough."""
    return np.ceil(similarity * size - 1e-9).astype(np.int64)


def least_size(similarity: float) -> int:
    """Words of the smallest set that can be similar enough to an unequal one, which has at least one word more."""
    return max(int(np.ceil(similarity / (1 - similarity) - 1e-6)), 1) if similarity < 1 else np.iinfo(np.int32).max


def distinct_words(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line and 44-bit key of every distinct word of each line, sorted."""
    found = []
    for start in range(0, len(offsets) - 1, RUN):  # a line's number within its run fits above the word
        ends = offsets[start:start + RUN + 1]
        line = np.repeat(np.arange(len(ends) - 1, dtype=np.uint64), np.diff(ends))
        key = np.sort(line << np.uint64(44) | words[ends[0]:ends[-1]])
        key = key[np.concatenate(([True], key[1:] != key[:-1]))] if len(key) else key
        found.append(((key >> np.uint64(44)).astype(np.int64) + start, key & np.uint64((1 << 44) - 1)))
    lines, keys = zip(*found, strict=True) if found else ([np.empty(0, np.int64)], [np.empty(0, np.uint64)])
    return np.concatenate(lines), np.concatenate(keys)


def set_anchors(mixed: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Keys of each set, a row each; two sets share a key about as often as 3 words drawn from both are common."""
    turns = mix(np.arange(1, ANCHORS * ANCHOR_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
    keys = np.tile(np.arange(ANCHORS, dtype=np.uint64), (len(starts), 1))
    if len(starts):
        for i, turn in enumerate(turns):  # each puts the words in another order, of which the first counts
            band = i // ANCHOR_WORDS
            keys[:, band] = mix(keys[:, band] * PRIME + np.minimum.reduceat(mixed * turn, starts))
    return keys


def line_sets(texts: pa.Array, rarity: np.ndarray, similarity: float):
    """For every line with a word: text, line number, set size, fingerprint, sketches, anchors, and its first words.

    ``rarity`` gives each counter a class from 0 (rare) to 255. Words are keys of
    44 bits that sort from rare to common.
    """
    split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    ends = np.asarray(split.offsets).astype(np.int64) - split.offsets[0].as_py()
    words, offsets = word_hashes(split.flatten())
    order = rarity[(words % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
    line, word = distinct_words(order << np.uint64(36) | words >> np.uint64(28), offsets)
    starts = np.flatnonzero(np.concatenate(([True], line[1:] != line[:-1]))) if len(line) else np.empty(0, np.int64)
    size = np.diff(np.append(starts, len(line)))
    mixed = mix(word * PRIME)
    prints = np.add.reduceat(mixed, starts) if len(starts) else mixed
    # Each word falls on a bit of one of two sketches. Bit b tells whether an odd number of words fall on it.
    bits, half = np.uint64(1) << (mixed >> np.uint64(58)), mixed >> np.uint64(57) & np.uint64(1)
    sketches = [np.bitwise_xor.reduceat(b, starts) if len(starts) else b for b in (bits * half, bits * (half ^ np.uint64(1)))]
    prefix = np.where(size < least_size(similarity), 0, size - least_shared(size, similarity) + 1)
    place = np.arange(len(line)) - np.repeat(starts, size)
    first = word[place < np.repeat(prefix, size)]
    text = np.searchsorted(ends, line[starts], "right") - 1
    return text, line[starts] - ends[text], size, prints, sketches, set_anchors(mixed, starts), first, prefix


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()),
                                    pa.array(values.view(np.int64)))


def _word_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A key for each distinct word of each text, equal only for the same word in the same row, and its row."""
    words, offsets = word_hashes(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    keys, first = np.unique(mix(words + mix((row + 1).astype(np.uint64) * PRIME)), return_index=True)
    return keys, row[first]


def _similar(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """The later sets (column 0) whose line is similar to an earlier one, compared word by word."""
    for batch in batches:
        for start, later in small_batches(batch.column(1), COMPARED_BYTES):
            n = len(later)
            (a, row_a), (b, row_b) = map(_word_sets, (later, batch.column(2).slice(start, n)))
            shared = np.bincount(row_a[np.intersect1d(a, b, assume_unique=True, return_indices=True)[1]], minlength=n)
            either = np.bincount(row_a, minlength=n) + np.bincount(row_b, minlength=n) - shared
            good = pa.array(shared >= similarity * either - 1e-9)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, n).filter(good)], ["print"])


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Lines (id, line) of columns ``id`` and ``text`` that resemble an earlier line.

    Earlier means a smaller (id, line number). Lines without a word are never
    listed. Every line counts as earlier, whether or not it is listed itself.
    """
    docs = docs.select(F.col("id").cast("long").alias("id"), "text")
    counts = word_counts(docs)
    shared = docs.sparkSession.sparkContext.broadcast(
        np.minimum(8 * np.log2(counts + 1), 255).astype(np.uint8))  # COUNTERS bytes

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in small_batches(batch.column(1)):
                text, line, size, prints, sketches, anchors, first, prefix = line_sets(texts, shared.value, similarity)
                ids = batch.column(0).slice(start, len(texts)).take(pa.array(text))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(line, pa.int32()), pa.array(size, pa.int32()), pa.array(prints.view(np.int64)),
                     *[pa.array(s.view(np.int64)) for s in sketches],
                     _lists(anchors.reshape(-1), np.full(len(size), ANCHORS)), _lists(first, prefix)],
                    ["id", "line", "size", "print", "sketch", "sketch_more", "anchors", "first"])

    lines = stored(docs.mapInArrow(split, LINE_SET), "line-sets")
    # Equal sets are one from here on, standing where they occur first.
    at = F.struct("id", "line")
    sets = stored(lines.groupBy("print").agg(F.min(F.struct(at.alias("at"), "size", "sketch", "sketch_more", "anchors", "first"))
                                             .alias("s"), F.count(F.lit(1)).alias("n")).select("print", "n", "s.*"), "distinct-sets")
    originals = _matched(sets.where(F.col("size") >= least_size(similarity)).drop("print", "n"), docs, similarity)
    known = sets.where("n > 1").select("print", F.col("at").alias("first_at"))
    copies = lines.select("id", "line", "print", at.alias("at")).join(known, "print").where("at > first_at")
    return copies.select("id", "line").unionByName(originals.select("at.id", "at.line"))


def _sketches(sets: DataFrame) -> list[str]:
    return [name for name in sets.columns if name.startswith("sketch")]


def _differing(x: str, y: str, sketches: list[str]) -> Column:
    """Differing bits of two sets' sketches; each takes at least one word that only one set has."""
    return sum((F.bit_count(F.col(f"{x}.{s}").bitwiseXOR(F.col(f"{y}.{s}"))) for s in sketches), F.lit(0))


def _alike(x: str, y: str, sketches: list[str], similarity: float) -> Column:
    """False only for sets whose sizes or sketches differ too much."""
    nx, ny = F.col(f"{x}.size"), F.col(f"{y}.size")
    return ((_differing(x, y, sketches) <= (1 - similarity) / (1 + similarity) * (nx + ny) + 1e-9)
            & (nx >= similarity * ny - 1e-9) & (ny >= similarity * nx - 1e-9))


def _matched(sets: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Places ``at`` of the sets that are similar to an earlier one."""
    found = _verified(stored(_likely_pairs(sets, similarity), "line-pairs"), docs, similarity)
    marked = sets.join(found.withColumn("found", F.lit(True)), "at", "left")
    index = stored(marked.select(F.col("at").alias("print"), "size", *_sketches(sets), "first",
                                 F.col("found").isNull().alias("open")), "open-sets")
    pairs = reduce(DataFrame.unionByName, [stored(_sharing_words(index, similarity, True, F.pmod("word", F.lit(PARTS)) == part),
                                                  "line-pairs") for part in range(PARTS)])
    return found.unionByName(_verified(pairs.select(F.col("b").alias("at"), F.col("a").alias("other")).distinct(),
                                       docs, similarity))


def _likely_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """At most one pair (at, other) for each set: the earlier set most like it among those it meets.

    With each anchor a set meets the earliest set that has it and the last one before itself.
    """
    sketches = _sketches(sets)
    one = F.struct("at", "size", *sketches)
    order = Window.partitionBy("anchor").orderBy("at.id", "at.line")
    met = (sets.select("at", "size", *sketches, F.explode("anchors").alias("anchor"))
           .select(one.alias("x"), F.lag(one).over(order).alias("before"),
                   F.first(one).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("earliest"))
           .where("before IS NOT NULL").select("x", F.explode(F.array("before", "earliest")).alias("y")))
    return (met.where(F.col("x.at") > F.col("y.at")).where(_alike("x", "y", sketches, similarity))
            .groupBy("x.at").agg(F.min(F.struct(_differing("x", "y", sketches).alias("bits"), "y.at")).alias("best"))
            .select("at", F.col("best.at").alias("other")))


def _sharing_words(sets: DataFrame, similarity: float, later: bool = False, words: Column | None = None) -> DataFrame:
    """Pairs (a, b) of sets, a < b, that share one of their first words and may be similar.

    One of them is ``open``; with ``later`` it is b. ``words`` limits the search to some
    of the words. Both sides of the join are the same index, and no condition concerns
    one side alone: so Spark shuffles the index once for both.
    """
    sketches = _sketches(sets)
    index = sets.select(F.posexplode("first").alias("place", "word"), "print", "size", *sketches, "open")
    index = index if words is None else index.where(words)
    x, y = index.alias("x"), index.alias("y")
    nx, ny = F.col("x.size"), F.col("y.size")
    enough = similarity / (1 + similarity) * (nx + ny) - 1e-9
    before = F.col("x.print") < F.col("y.print")
    wanted = F.when(before, F.col("y.open")) if later else before & (F.col("x.open") | F.col("y.open"))
    return (x.join(y, F.col("x.word") == F.col("y.word"))
            .where(_alike("x", "y", sketches, similarity)).where(wanted)
            # Words before these two cannot be shared if this is the first common one.
            .where(F.least(nx - F.col("x.place"), ny - F.col("y.place")) >= enough)
            .select(F.col("x.print").alias("a"), F.col("y.print").alias("b")).distinct())


def _verified(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Places ``at`` from ``pairs`` (at, other) whose two lines are similar enough."""
    places = stored(pairs.select("at").unionByName(pairs.select(F.col("other").alias("at"))).distinct()
                    .groupBy(F.col("at.id").alias("id")).agg(F.collect_set("at.line").alias("lines")), "line-places")
    near = bloom.mark(docs, bloom.build(places, "id"), "id", "near").where("near").drop("near")
    texts = stored(near.join(places, "id").select("id", F.split("text", "\n").alias("all"), F.explode("lines").alias("line"))
                   .select(F.struct("id", "line").alias("at"), F.col("all")[F.col("line")].alias("text")), "line-texts")
    both = (pairs.join(texts.withColumnRenamed("text", "later"), "at")
            .join(texts.select(F.col("at").alias("other"), F.col("text").alias("earlier")), "other"))
    similar = both.select("at", "later", "earlier").mapInArrow(
        lambda batches: _similar(batches, similarity), "print struct<id:long,line:int>")
    return stored(similar.select(F.col("print").alias("at")).distinct(), "similar-lines")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          similarity: float = 0.8) -> DataFrame:
    """Every document without the lines that resemble an earlier one: id, text, removed line numbers.

    Ids must be unique whole numbers. A null text stays null; a document that
    loses all its lines has an empty text.
    """
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    removed = stored(repeated_lines(named, similarity).groupBy("id").agg(
        F.sort_array(F.collect_list("line")).alias("removed")), "removed-lines")
    marked = bloom.mark(named, bloom.build(removed, "id"), "id", "changed")
    none = F.array().cast("array<int>")
    kept = F.filter(F.transform(F.split("text", "\n"), lambda text, i: F.when(~F.array_contains("removed", i), text)),
                    lambda text: text.isNotNull())
    changed = marked.where("changed").join(removed, "id", "left").withColumn("removed", F.coalesce("removed", none))
    return (marked.where("NOT changed").select("id", "text", none.alias("removed"))
            .unionByName(changed.select("id", F.when(F.size("removed") == 0, F.col("text"))
                                        .otherwise(F.array_join(kept, "\n")).alias("text"), "removed"))
            .withColumnRenamed("id", id_col))
