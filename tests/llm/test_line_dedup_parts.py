"""Parts of the search for similar lines against plain versions."""

import random

import pyarrow as pa

from goalline.llm import line_dedup
from goalline.llm.storage import stored


def test_similar_sets_from_one_shuffled_index(spark):
    draw = random.Random(3)
    sets = [frozenset(draw.sample(range(12), draw.randrange(4, 9))) for _ in range(60)]
    sets = [*dict.fromkeys(sets)]
    rows = [(i, len(s), 0, sorted(s)[:len(s) - int(line_dedup.least_shared(len(s), 0.8)) + 1], i % 3 > 0) for i, s in enumerate(sets)]
    frame = spark.createDataFrame(rows, "print long, size int, sketch long, first array<long>, open boolean")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        pairs = line_dedup._sharing_words(stored(frame, "few-sets"), 0.8)
        got = {tuple(r) for r in pairs.collect()}
        assert "ReusedExchange" in pairs._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    want = {(i, j) for j in range(len(sets)) for i in range(j) if (i % 3 or j % 3)
            and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    assert want and want <= got


def test_compared_lines():
    later = ["a b c d e", "a a b", "x", None, "p q r s"]
    earlier = ["a b c d", "b a", "y", "x", "s r q t"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(5)), pa.array(later), pa.array(earlier)], ["print", "later", "earlier"])
    assert [i for b in line_dedup._similar(iter([batch]), 0.8) for i in b.column(0).to_pylist()] == [0, 1]


def test_variants_of_a_line_are_not_all_compared_with_each_other(spark, monkeypatch):
    words = [f"w{i}" for i in range(40)]
    # Every word also stands in an earlier line of its own, so single words lead to unrelated lines.
    others = "\n".join(f"{w} a{i} b{i} c{i} d{i} e{i}" for i, w in enumerate(words))
    variants = [" ".join([*words[:i % 40], f"v{i}", *words[i % 40 + 1:]]) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate([others, *variants])), "id long, text string")
    compared, verified = [], line_dedup._verified

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(line_dedup, "_verified", counted)
    got = sorted(tuple(r) for r in line_dedup.repeated_lines(docs).collect())
    assert got == [(i, 0) for i in range(2, 61)]
    assert sum(compared) < 3 * len(variants)
