"""Grouping of spelling variants among all words of a corpus.

The words form two tries, one from their first letters and one from their last. A
node's number follows from its parent's number and the letter between them, so all
tasks number nodes alike without exchanging any. A pair of nodes, one from each
trie, stands for a beginning and an ending. Words that differ in one letter share
such a pair: each skips the letter between both nodes, or one of them skips a
letter where the other has nothing. The dictionary of pairs therefore gives exactly
the words one edit apart, and at most one word per letter of the alphabet has the
same beginning and ending around a skipped letter, so no entry can grow large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalline.llm.shingles import PRIME, mix, small_batches
from goalline.llm.storage import stored

WORD = r"[A-Za-zÀ-ÿ]"
SKIPPED, FIRST_SKIPPED, WHOLE = 0, 1, 2  # kinds of dictionary entries


def lower_ascii(word: Column) -> Column:
    """The word with only A to Z in lower case."""
    # Without other letters this is what lower() does, and far cheaper than translate().
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        F.translate(word, capitals, capitals.lower()))


def letter_runs(docs: DataFrame, least: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every maximal run of at least ``least`` Latin letters in each whole text: the id and ``word``.

    A to Z become lower case. A null text has no words.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"{WORD}{{{least},}}"), F.lit(0))
    return docs.select(id_col, F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def count_words(words: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """Each distinct ``word`` with its number of rows ``n``, without short and rare ones."""
    return (words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def trie_nodes(letters: np.ndarray) -> np.ndarray:
    """Node numbers along the path of each row of letters, the root first."""
    nodes = np.zeros((letters.shape[0], letters.shape[1] + 1), np.uint64)
    for i in range(letters.shape[1]):
        nodes[:, i + 1] = mix(nodes[:, i] * PRIME + letters[:, i] + np.uint64(1))
    return nodes


def pair_entries(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary entries of words of equal length: index of the word, prefix node, suffix node and kind."""
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    n, length = letters.shape
    prefix, suffix = trie_nodes(letters), trie_nodes(letters[:, ::-1])[:, ::-1]
    # Skipping either of two equal neighbours leaves the same word, so the first one counts for that.
    first = np.ones((n, length), bool)
    first[:, 1:] = letters[:, 1:] != letters[:, :-1]
    kind = np.concatenate([np.where(first, FIRST_SKIPPED, SKIPPED), np.full((n, length + 1), WHOLE)], axis=1)
    return (np.repeat(np.arange(n), 2 * length + 1), np.concatenate([prefix[:, :-1], prefix], axis=1).reshape(-1),
            np.concatenate([suffix[:, 1:], suffix], axis=1).reshape(-1), kind.reshape(-1))


def pair_dictionary(words: DataFrame) -> DataFrame:
    """All entries (word, n, prefix, suffix, kind) of the words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(pa.compute.utf8_length(batch.column(0)))
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                for start, part in small_batches(rows.column(0), 1 << 20):
                    of, prefix, suffix, kind = pair_entries(part)
                    yield pa.RecordBatch.from_arrays(
                        [*(c.take(pa.array(of + start)) for c in rows.columns), pa.array(prefix.view(np.int64)),
                         pa.array(suffix.view(np.int64)), pa.array(kind, pa.int8())],
                        ["word", "n", "prefix", "suffix", "kind"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, prefix long, suffix long, kind byte")


def near_words(words: DataFrame) -> DataFrame:
    """For each word with neighbours: their number ``n_near``, and the first of them, ``near`` (less, word).

    Neighbours differ by one inserted, deleted or replaced letter. They are ordered
    by falling frequency (``less`` is its negative), then by code point; ``near`` is
    null if the word itself comes first. Each pair of words meets in one entry only,
    so the numbers just add up.
    """
    kind, own, entry = F.col("kind"), F.struct((-F.col("n")).alias("less"), "word"), Window.partitionBy("prefix", "suffix")
    kinds = {"skipped": kind != WHOLE, "first": kind == FIRST_SKIPPED, "whole": kind == WHOLE}
    met = pair_dictionary(words).select(
        "word", "kind", own.alias("own"), *(F.count_if(has).over(entry).alias(name) for name, has in kinds.items()),
        *(F.min(F.when(has, own)).over(entry).alias(f"best_{name}") for name, has in kinds.items()))
    # A skipped letter meets other skipped letters, and the first of equal ones the word without it.
    number = (F.when(kind == WHOLE, F.col("first"))
              .otherwise(F.col("skipped") - 1 + F.when(kind == FIRST_SKIPPED, F.col("whole")).otherwise(0)))
    best = (F.when(kind == WHOLE, F.col("best_first"))
            .otherwise(F.least("best_skipped", F.when(kind == FIRST_SKIPPED, F.col("best_whole")))))
    return (met.select("word", number.alias("met"), F.when(best < F.col("own"), best).alias("best")).where("met > 0")
            .groupBy("word").agg(F.sum("met").alias("n_near"), F.min("best").alias("near")))


def follow(forms: DataFrame) -> DataFrame:
    """The last word reached from each one over ``forms`` (word, form): word, root.

    Every round doubles the steps taken. Forms grow in frequency by a factor, so
    there are few steps.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(onward, "root", "left"), "spelling-roots")
        if joined.where("next IS NOT NULL").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, factor: int = 10) -> DataFrame:
    """For every ``word`` (with its frequency ``n``) the form that it is a variant of.

    Returns word, form, root, n, n_near and form_n. ``form`` is the most frequent
    word one edit away (of equal ones the first in code-point order) if that is at
    least ``factor`` times as frequent, else null. ``root`` is the last form reached
    from form to form, or the word itself. Words have to be distinct, with at least
    one letter; rows with a null word or frequency are left out, as are other columns.
    """
    words = stored(words.select("word", "n").where("word != '' AND n IS NOT NULL"), "spelling-words")
    near = words.join(near_words(words), "word", "left")
    frequent = -F.col("near.less") >= factor * F.col("n")
    judged = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                F.when(frequent, F.col("near.word")).alias("form"),
                                F.when(frequent, -F.col("near.less")).alias("form_n")), "spelling-forms")
    roots = follow(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                                                     "n_near", "form_n")
