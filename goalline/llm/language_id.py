"""Language identification from character n-grams.

A multinomial logistic regression on TF-IDF weights of hashed character n-grams,
trained with follow-the-regularised-leader, whose elastic-net penalties keep most
weights at zero. A temperature fitted on held-back texts makes the probabilities
honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalline.llm.shingles import mix, small_batches

UNKNOWN = "und"
LETTER = r"\p{L}"
SIZES = (1, 2, 3)
BUCKETS = 1 << 16
SCALE = 100.0  # term frequencies are shares of a text; this brings weights near one
BATCH_BYTES = 1 << 18


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all n-grams of all texts, and the text each belongs to.

    Texts are lower-cased; anything but letters, and the edges, count as one space.
    """
    codes = np.frombuffer(" ".join(["", *texts, ""]).lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = [len(t.lower()) + 1 for t in texts]
    text = np.repeat(np.arange(len(texts)), lengths)
    codes = codes[1:1 + len(text)]  # each text with the space behind it
    solid = (codes > 0x2BF) | ((codes > 0xBF) & (codes != 0xD7) & (codes != 0xF7)) | ((codes > 0x60) & (codes < 0x7B))
    codes = np.where(solid, codes, 0x20)
    keep = np.ones(len(codes), bool)
    keep[1:] = solid[1:] | solid[:-1]
    codes, text = codes[keep].astype(np.uint64), text[keep]
    found, owner = [], []
    for n in SIZES:
        if len(codes) < n:
            continue
        key = np.zeros(len(codes) - n + 1, np.uint64)
        for k in range(n):
            key = (key << np.uint64(21)) | codes[k:len(codes) - n + 1 + k]
        inside = text[:len(key)] == text[n - 1:]
        found.append((mix(key[inside] + np.uint64(n)) % np.uint64(BUCKETS)).astype(np.int64))
        owner.append(text[:len(key)][inside])
    return np.concatenate(found or [np.empty(0, np.int64)]), np.concatenate(owner or [np.empty(0, np.int64)])


@dataclass
class LanguageModel:
    """Languages, a weight for each bucket and language (IDF included), and the temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, texts: list[str]) -> np.ndarray:
        buckets, owner = ngram_buckets(texts)
        scores = np.empty((len(texts), len(self.languages)))
        total = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        for k in range(len(self.languages)):
            scores[:, k] = np.bincount(owner, self.weights[:, k][buckets], len(texts)) * SCALE / total
        return softmax((scores + self.bias) / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts of column ``text`` each bucket occurs, and the number of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for _, part in small_batches(batch.column(0), BATCH_BYTES):
                buckets, owner = ngram_buckets([t or "" for t in part.to_pylist()])
                found += np.bincount(np.unique(owner * BUCKETS + buckets) % BUCKETS, minlength=BUCKETS)
                n += len(part)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, BUCKETS)), pa.array(np.append(found[some], n))],
                                         ["bucket", "n"])

    # One row for each bucket, whatever the size of the corpus.
    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    got = rows.toPandas()
    counts = np.zeros(BUCKETS + 1, np.int64)
    counts[got["bucket"].to_numpy(np.int64)] = got["n"]
    return counts[:BUCKETS], int(counts[BUCKETS])


def follow_the_regularised_leader(rows: list[tuple[np.ndarray, np.ndarray]], answers: np.ndarray, classes: int,
                                  passes: int = 4, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02,
                                  l2: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of the regression; each row is its (buckets, values)."""
    lead, squares = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(at):
        z = lead[at]
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(squares[at])) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, values = np.append(rows[i][0], BUCKETS), np.append(rows[i][1], 1.0)
            now = weights(at)
            wrong = softmax(values @ now)
            wrong[answers[i]] -= 1
            slope = values[:, None] * wrong
            grown = squares[at] + slope * slope
            lead[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / alpha * now
            squares[at] = grown
    final = weights(np.arange(BUCKETS + 1))
    return final[:-1], final[-1]


def _fit(examples: pd.DataFrame, idf: np.ndarray) -> LanguageModel:
    languages = sorted(examples["lang"].unique())
    answers = np.searchsorted(languages, examples["lang"])
    rows = []
    for text in examples["text"]:
        buckets, n = np.unique(ngram_buckets([text])[0], return_counts=True)
        rows.append((buckets.astype(np.int32), (n / max(n.sum(), 1) * SCALE * idf[buckets]).astype(np.float32)))
    held = np.arange(len(rows)) % 5 == 4  # for the temperature
    weights, bias = follow_the_regularised_leader([r for r, h in zip(rows, held, strict=True) if not h],
                                                  answers[~held], len(languages))
    model = LanguageModel(languages, weights * idf[:, None], bias)
    if held.any():
        scores = np.array([v @ weights[b] + bias for (b, v), h in zip(rows, held, strict=True) if h])
        right = answers[held]
        grid = np.geomspace(0.25, 8, 41)
        loss = [-np.log(softmax(scores / t)[np.arange(len(right)), right] + 1e-12).mean() for t in grid]
        model.temperature = float(grid[int(np.argmin(loss))])
    return model


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          max_examples: int = 3000) -> LanguageModel | None:
    """Fit the model; None if no text with a letter has a language.

    Document frequencies come from all labelled texts. The regression is fitted,
    in one task, on at most ``max_examples`` of them, chosen by a hash of the id.
    """
    known = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER))
    counts, total = document_frequencies(known)
    if not total:
        return None
    idf = np.log((1 + total) / (1 + counts)) + 0.1
    chosen = known.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(max_examples)
    examples = known.join(F.broadcast(chosen), "id").withColumn("model", F.lit(0))  # at most max_examples ids

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        model = _fit(frame.sort_values(["id", "text", "lang"], ignore_index=True), idf)
        return pd.DataFrame({"languages": [model.languages], "weights": [model.weights.astype("<f4").tobytes()],
                             "bias": [model.bias.tolist()], "temperature": [model.temperature]})

    row = examples.groupBy("model").applyInPandas(
        fit, "languages array<string>, weights binary, bias array<double>, temperature double").first()
    languages = list(row["languages"])
    return LanguageModel(languages, np.frombuffer(row["weights"], "<f4").reshape(-1, len(languages)),
                         np.array(row["bias"]), row["temperature"])


def predict(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add lang_pred and score, the probability of that language, to the rows of ``docs`` in ``row``.

    Null texts, texts without a letter, and all texts if there is no model, get
    ``und`` with score 0. Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS weights for each language

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for batch in batches:
            names, scores = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            for start, part in small_batches(batch, BATCH_BYTES):
                texts = part.to_pylist()
                some = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if known else []
                if some:
                    chances = known.probabilities([texts[i] for i in some])
                    best = chances.argmax(axis=1)
                    names[start + np.array(some)] = np.array(known.languages, object)[best]
                    scores[start + np.array(some)] = chances[np.arange(len(some)), best]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    # Only texts go to Python. Were the function deterministic, a filter on its result would run it twice.
    judge = F.arrow_udf(run, "lang_pred string, score double").asNondeterministic()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return docs.select(row, judge(F.col(text_col)).alias("judged")).select("row", "judged.*")
