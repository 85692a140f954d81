"""Near-duplicate documents by BagMinHash.

A document is the bag of its five-word shingles. Every shingle owns a Poisson
process over time and weight, the weight axis being cut into levels 1, 2, 4, 8
and so on; a shingle that occurs w times sees the points below weight w. The
earliest point in each register is the signature, and two signatures agree in a
register with a probability equal to the weighted Jaccard similarity of the bags.
Documents that agree in all registers of a band are compared exactly, unless a
sketch of four bits of each register already shows that they differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalline.llm import bloom
from goalline.llm.components import connected
from goalline.llm.shingles import PRIME, mix, shingle_bags, small_batches
from goalline.llm.storage import stored

REGISTERS = 125
MOST_MISSED = 1 / 20_000  # of the pairs that are just similar enough, those that may share no band
TICKS = float(1 << 40)  # times are whole ticks, so that sums do not depend on their order
SKETCH_BITS = 4
FINE_REGISTERS, FINE_BITS = 1024, 2  # of the sketches that tell crowded texts apart
FINE_ROWS = 2048  # texts that get such sketches at a time
ASKERS = 1024  # members of a bucket that meet all others in one pass
SPREADS = 5  # pairs whose sketches agree less than expected by so many standard deviations are not compared
BATCH_BYTES = 1 << 20  # of text that a worker hashes at a time
SIGNATURE = "id long, n_shingles long, print_a long, print_b long, bands array<long>, sketch array<long>"


def bands_and_rows(similarity: float) -> tuple[int, int]:
    """The longest bands, and how many of them, that miss hardly any pair of that similarity."""
    for rows in range(REGISTERS, 0, -1):
        bands = REGISTERS // rows
        if 0 < similarity <= 1 and (1 - similarity ** rows) ** bands <= MOST_MISSED:
            return bands, rows
    raise ValueError(f"similarity must be from 0.08 to 1, not {similarity}")


def signatures(doc: np.ndarray, key: np.ndarray, weight: np.ndarray, docs: int, registers: int) -> np.ndarray:
    """BagMinHash signature of each bag: the earliest tick in each register.

    Bags without elements keep the largest integer everywhere.
    """
    out = np.full((docs, registers), np.iinfo(np.int64).max)
    total = np.bincount(doc, weight, docs)
    # By this time all registers have a point, but for about one bag in 20.
    horizon = registers * (np.log(registers) + 3) / np.maximum(total, 1) * TICKS
    levels = np.frexp(weight - 0.5)[1].clip(0) + 1  # weight 1 has one level, 2 two, 3 and 4 three
    todo = np.arange(len(doc))
    while len(todo):
        element = np.repeat(todo, levels[todo])
        level = np.arange(len(element)) - np.repeat(np.cumsum(levels[todo]) - levels[todo], levels[todo])
        _scatter_points(out, doc[element], key[element], weight[element], level, horizon)
        short = out.max(axis=1) == np.iinfo(np.int64).max
        horizon = horizon * 2
        todo = todo[short[doc[todo]]]
    return out


def _scatter_points(out, doc, key, weight, level, horizon) -> None:
    """Put the points of all processes up to the horizon into the registers."""
    floor = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    rate = np.maximum(floor, 1)
    seed = mix(key * PRIME + level.astype(np.uint64))
    at, drawn, end = np.zeros(len(doc), np.int64), 0, horizon[doc]
    registers = out.shape[1]
    flat = out.reshape(-1)
    while len(doc):
        steps = int(np.clip(200_000 // len(doc), 1, 64))
        draw = mix(seed[:, None] + (np.arange(drawn, drawn + steps, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)))
        wait = -np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / rate[:, None] * TICKS
        times = at[:, None] + np.cumsum(wait.astype(np.int64) + 1, axis=1)
        row, column = np.nonzero(times <= end[:, None])
        which = mix(draw[row, column] ^ PRIME)
        # A point's height within its level; those above the shingle's weight are not seen.
        height = floor[row] + ((which >> np.uint64(32)) % rate[row].astype(np.uint64)).astype(np.int64)
        register = ((which & np.uint64(0xFFFFFFFF)) % np.uint64(registers)).astype(np.int64)
        seen = height < weight[row]
        np.minimum.at(flat, (doc[row] * registers + register)[seen], times[row, column][seen])
        at, drawn = times[:, -1], drawn + steps
        alive = at <= end
        doc, weight, floor, rate, seed, at, end = (x[alive] for x in (doc, weight, floor, rate, seed, at, end))


def sketches(signed: np.ndarray, kept: int = SKETCH_BITS) -> np.ndarray:
    """The lowest bits of scrambled registers: for each 64 registers, one word of every bit."""
    bits = mix(signed ^ PRIME)
    words = []
    for start in range(0, signed.shape[1], 64):
        part = bits[:, start:start + 64]
        place = np.arange(part.shape[1], dtype=np.uint64)
        words += [(((part >> np.uint64(k)) & np.uint64(1)) << place).sum(axis=1, dtype=np.uint64)
                  for k in range(kept)]
    return np.stack(words, axis=1).view(np.int64)


def _differing(one: str, other: str, registers: int = REGISTERS, kept: int = SKETCH_BITS) -> Column:
    """In how many registers two sketches differ."""
    return sum((F.bit_count(reduce(Column.bitwiseOR, [F.col(one)[k].bitwiseXOR(F.col(other)[k])
                                                      for k in range(w * kept, (w + 1) * kept)]))
                for w in range(-(-registers // 64))), F.lit(0))


def most_differing(similarity: float, registers: int = REGISTERS, kept: int = SKETCH_BITS) -> int:
    """The most registers in which sketches of texts of that similarity differ, but for rare accidents."""
    share = (1 - similarity) * (1 - 0.5 ** kept)
    return int(registers * share + SPREADS * (registers * share * (1 - share)) ** 0.5)


def _finely_alike(one: str, other: str, similarity: float) -> Column:
    return _differing(one, other, FINE_REGISTERS, FINE_BITS) <= most_differing(similarity, FINE_REGISTERS, FINE_BITS)


def _sketch_finely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in small_batches(batch.column(1), BATCH_BYTES):
            for row in range(0, len(texts), FINE_ROWS):
                part = texts.slice(row, FINE_ROWS)
                fine = sketches(signatures(*shingle_bags(part), len(part), FINE_REGISTERS).view(np.uint64), FINE_BITS)
                ends = pa.array(np.arange(len(part) + 1, dtype=np.int32) * fine.shape[1])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start + row, len(part)),
                                                  pa.ListArray.from_arrays(ends, pa.array(fine.reshape(-1)))], ["id", "fine"])


def _sign(batches: Iterator[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in small_batches(batch.column(1), BATCH_BYTES):
            n = len(texts)
            doc, key, weight = shingle_bags(texts)
            signed = signatures(doc, key, weight, n, REGISTERS).view(np.uint64)
            sketch = sketches(signed)
            signed = signed[:, :bands * rows].reshape(n, bands, rows)
            band = np.arange(bands, dtype=np.uint64)[None, :]
            for r in range(rows):
                band = mix(band * PRIME + signed[:, :, r])
            prints = []
            for salt in (1, 2):
                sums = np.zeros(n, np.uint64)
                np.add.at(sums, doc, mix(key * PRIME + np.uint64(salt)) * weight.astype(np.uint64))
                prints.append(pa.array(sums.view(np.int64)))
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * x.shape[1]),
                                              pa.array(x.reshape(-1).view(np.int64))) for x in (band, sketch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, n), pa.array(np.bincount(doc, weight, n).astype(np.int64)), *prints,
                 *lists], ["id", "n_shingles", "print_a", "print_b", "bands", "sketch"])


def similarities(texts: pa.Array, others: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the whole shingle bags of each text and its partner."""
    n = len(texts)
    sides = [shingle_bags(side) for side in (texts, others)]
    pair, key, weight = (np.concatenate(x) for x in zip(*sides, strict=True))
    # Sorted by pair and shingle, a shingle of both sides stands next to itself.
    both = (pair.astype(np.uint64) << np.uint64(44)) | key
    order = np.argsort(both, kind="stable")
    pair, both, weight = pair[order], both[order], weight[order]
    twice = np.flatnonzero(both[1:] == both[:-1])
    shared = np.bincount(pair[twice], np.minimum(weight[twice], weight[twice + 1]), n)
    return shared / np.maximum(np.bincount(pair, weight, n) - shared, 1)


def _compare(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in small_batches(batch.column(2), BATCH_BYTES):
            a, b = (batch.column(k).slice(start, len(texts)) for k in (0, 1))
            similar = similarities(texts, batch.column(3).slice(start, len(texts))) >= least
            yield pa.RecordBatch.from_arrays([a, b, pa.array(similar)], ["a", "b", "similar"])


def _compared(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) with ``similar``; only the texts of paired documents move."""
    def side(name: str) -> DataFrame:
        return texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))

    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return stored(joined.mapInArrow(lambda batches: _compare(batches, least), "a long, b long, similar boolean"),
                  "compared")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           similarity: float = 0.8) -> DataFrame:
    """Class of near-duplicates of every document: id, class_id, kept.

    Two documents are linked when the weighted Jaccard similarity of their
    shingle bags reaches ``similarity``; classes are the connected components,
    named by their smallest id, which is the one kept. ``similarity`` can be from 0.08
    to 1; the lower it is, the more documents are compared. Texts without words, null
    ones included, are similar to nothing. Ids must be unique whole numbers; rows
    with a null id form no class and are kept.
    """
    bands, rows = bands_and_rows(similarity)
    signed = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                    .mapInArrow(lambda batches: _sign(batches, bands, rows), SIGNATURE), "signatures")
    usable = signed.where("n_shingles > 0 AND id IS NOT NULL")
    # Equal bags are one text from here on.
    texts = stored(usable.groupBy("print_a", "print_b").agg(F.min_by(F.struct("bands", "sketch"), "id").alias("s"),
                                                            F.min("id").alias("rep"))
                   .select("print_a", "print_b", "rep", "s.*"), "distinct-bags")
    banded = texts.select(F.explode("bands").alias("key"), F.col("rep").alias("id"))
    shared = stored(banded.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-keys")
    shared = stored(banded.join(shared, "key"), "shared-buckets")
    # Documents that share buckets with the most others are likely originals.
    weight = stored(shared.groupBy("id").agg(F.sum("n").alias("weight")), "bucket-weights")
    sketch = texts.select(F.col("rep").alias("id"), "sketch")
    buckets = stored(shared.join(weight.join(sketch, "id"), "id").select("key", "id", "weight", "sketch"), "buckets")
    classes = _resolve(buckets, _paired_texts(docs, weight.select("id"), id_col, text_col), similarity)
    named = (usable.select("id", "print_a", "print_b")
             .join(texts.select("print_a", "print_b", "rep"), ["print_a", "print_b"])
             .join(classes.withColumnRenamed("id", "rep"), "rep", "left")
             .select("id", F.coalesce("class_id", "rep").alias("class_id")))
    alone = signed.where("n_shingles = 0 OR id IS NULL").select("id", F.col("id").alias("class_id"))
    return named.unionByName(alone).select(F.col("id").alias(id_col), "class_id",
                                           F.col("id").eqNullSafe(F.col("class_id")).alias("kept"))


def _paired_texts(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Texts of the documents that share a bucket; a filter keeps all others from being shuffled."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    near = bloom.mark(texts, bloom.build(ids, "id"), "id", "near").where("near").drop("near")
    return stored(near.join(ids, "id", "left_semi"), "bucket-texts")


def _resolve(buckets: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Classes of the linked documents, missing no link between two that share a bucket.

    In each bucket the document that shares buckets with the most others is the hub.
    First every document meets the hub it resembles most, which joins most copies.
    Then, in buckets that still hold several classes, members outside the largest class
    meet all members of other classes. If there are many, one member of each class first
    meets one of the largest, other ones in each pass, as long as that joins any, and
    only some meet all others in a pass; as classes merge, few are left for the next one.
    The joins themselves leave out pairs whose sketches differ too much; those used here
    have more registers than the first ones, as crowded texts are often nearly similar.
    """
    most_apart = most_differing(similarity)
    hubs = stored(buckets.groupBy("key").agg(F.max(F.struct("weight", -F.col("id"), "sketch")).alias("hub"))
                  .select("key", (-F.col("hub.col2")).alias("hub"), F.col("hub.sketch").alias("hub_sketch")), "bucket-hubs")
    apart = _differing("sketch", "hub_sketch")
    first = (buckets.join(hubs, "key").where("id != hub").where(apart <= most_apart)
             .groupBy("id").agg(F.min(F.struct(apart.alias("apart"), "hub")).alias("best"))
             .select(F.greatest("id", "best.hub").alias("a"), F.least("id", "best.hub").alias("b")).distinct())
    compared = _compared(first, texts, similarity)
    classes = stored(connected(compared.where("similar")), "classes")

    def merged(new: DataFrame) -> DataFrame | None:
        """The classes after new comparisons; None if these link nothing."""
        links = new.where("similar").select("a", "b")
        if links.isEmpty():
            return None
        return stored(connected(links.unionByName(classes.toDF("a", "b"))), "classes")

    fine, width, turn = None, ASKERS, 0
    while True:
        members = stored(buckets.join(classes, "id", "left")
                         .select("key", "id", F.coalesce("class_id", "id").alias("class_id")), "bucket-classes")
        sizes = members.groupBy("key", "class_id").agg(F.count(F.lit(1)).alias("n"))
        mixed = stored(sizes.groupBy("key").agg(F.max(F.struct("n", "class_id")).alias("main"), F.sum("n").alias("n"))
                       .select("key", F.col("main.class_id").alias("main"), (F.col("n") - F.col("main.n")).alias("others"))
                       .where("others > 0"), "mixed-buckets")
        most = mixed.agg(F.max("others")).first()[0]
        if most is None:
            return classes
        if fine is None:
            keys = buckets.groupBy("id").agg(F.collect_set("key").alias("keys"))
            fine = stored(texts.mapInArrow(_sketch_finely, "id long, fine array<long>").join(keys, "id"), "fine-sketches")
        open_members = stored(members.join(mixed, "key").join(fine, "id"), "open-members")
        if most > width and turn is not None:
            new = _compared(_class_members(open_members, turn, similarity)
                            .join(compared.select("a", "b"), ["a", "b"], "left_anti"), texts, similarity)
            compared = compared.unionByName(new)
            if (larger := merged(new)) is not None:
                classes, turn = larger, turn + 1
                continue
            turn = None  # the classes are as before, and so are the members in hand
        chance = F.pmod(F.xxhash64("id", F.lit(width)), F.lit(1 << 20)) * F.col("others") < F.lit(width << 20)
        asking = open_members.withColumn("asks", (F.col("class_id") != F.col("main")) & chance)
        pairs = _asked_pairs(asking, similarity).join(compared.select("a", "b"), ["a", "b"], "left_anti")
        new = _compared(pairs, texts, similarity)
        compared = compared.unionByName(new)
        larger = merged(new)
        classes = classes if larger is None else larger
        if most <= width:
            return classes
        width *= 64


def _asked_pairs(asking: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of a member that ``asks`` and one of another class in the same bucket.

    Two members meet in the first bucket that they share and in no other. They may
    ask in some buckets only; when all members outside the largest class ask, no pair is missed.
    """
    askers = (asking.where("asks")
              .select("key", F.col("id").alias("asker"), F.col("class_id").alias("own"), F.col("fine").alias("asker_fine"),
                      F.col("keys").alias("asker_keys")))
    # Two that both ask would meet twice.
    return (asking.join(askers, "key").where("class_id != own AND (NOT asks OR id < asker)")
            .where(_finely_alike("fine", "asker_fine", similarity))
            .where(F.array_min(F.array_intersect("keys", "asker_keys")) == F.col("key"))
            .select(F.greatest("id", "asker").alias("a"), F.least("id", "asker").alias("b")))


def _class_members(open_members: DataFrame, turn: int, similarity: float) -> DataFrame:
    """Pairs (a, b) of one member of each class and one of the largest class in the same bucket."""
    chosen = (open_members.groupBy("key", "class_id", "main")
              .agg(F.min_by(F.struct("id", "fine"), F.xxhash64("id", F.lit(turn))).alias("one")))
    largest = chosen.where("class_id = main").select("key", F.col("one").alias("other"))
    return (chosen.where("class_id != main").join(largest, "key")
            .where(_finely_alike("one.fine", "other.fine", similarity))
            .select(F.greatest("one.id", "other.id").alias("a"), F.least("one.id", "other.id").alias("b")).distinct())


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     similarity: float = 0.8) -> DataFrame:
    """The documents without near-duplicates: the smallest id of every class, columns unchanged."""
    classes = near_duplicate_classes(docs, id_col, text_col, similarity)
    dropped = stored(classes.where("NOT kept").select(F.col(id_col).cast("long").alias("__dropped")), "dropped-ids")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(id_col).cast("long").alias("__dropped"))
    marked = bloom.mark(rows, bloom.build(dropped, "__dropped"), "__dropped", "maybe")
    checked = marked.where("maybe").join(dropped, "__dropped", "left_anti")
    return marked.where("NOT maybe").select("row").unionByName(checked.select("row")).select("row.*")
