"""Parts of the near-duplicate search against plain versions."""

import random
from collections import Counter
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from goalline.llm.components import connected, stars
from goalline.llm.near_dedup import (FINE_BITS, FINE_REGISTERS, REGISTERS, SKETCH_BITS, _asked_pairs, _sketch_finely,
                                     bands_and_rows, most_differing, near_duplicate_classes, similarities)


def test_components_joined_only_through_a_larger_id(spark):
    links = [(3, 1), (3, 2), (5, 4), (6, 5), (7, 7)]
    got = sorted(map(tuple, connected(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 4)]


def test_similarities_equal_counted_shingles():
    def bag(text):
        words = text.split()
        return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))

    draw = random.Random(2)
    texts = [" ".join(draw.choices("abc", k=draw.randrange(40))) for _ in range(200)]
    others = [t if draw.random() < 0.3 else " ".join([*t.split()[:-3], "z"]) for t in texts]
    got = similarities(pa.array(texts, pa.large_string()), pa.array(others, pa.large_string()))
    want = [(bag(a) & bag(b)).total() / max((bag(a) | bag(b)).total(), 1) for a, b in zip(texts, others, strict=True)]
    assert got.tolist() == pytest.approx(want)


@pytest.mark.parametrize("similarity", [0.8, 0.81, 0.85, 0.9])
def test_sketches_lose_fewer_pairs_than_bands(similarity):
    differs = (1 - similarity) * (1 - 0.5 ** SKETCH_BITS)
    lost = sum(comb(REGISTERS, k) * differs ** k * (1 - differs) ** (REGISTERS - k)
               for k in range(most_differing(similarity) + 1, REGISTERS + 1))
    assert lost < (1 - 0.8 ** 5) ** 25 / 4  # 25 bands of 5 registers


def test_bands_suit_the_similarity():
    assert bands_and_rows(0.8) == (25, 5)
    for similarity in (0.1, 0.3, 0.5, 0.6, 0.7, 0.9, 1.0):
        bands, rows = bands_and_rows(similarity)
        assert bands * rows <= REGISTERS and (1 - similarity ** rows) ** bands <= 1 / 20_000
    for similarity in (0, 0.05, 1.1):
        with pytest.raises(ValueError):
            bands_and_rows(similarity)


def test_pairs_of_low_similarity_are_found(spark):
    # 100 shingles each, of which 68 are shared: a similarity of 68 / 132.
    texts = [(2 * k + side, " ".join(f"{k}-{i if i < 72 else (side, i)}".replace(" ", "") for i in range(104)))
             for k in range(40) for side in (0, 1)]
    classes = near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string"), similarity=0.5)
    assert {r.doc_id: r.class_id for r in classes.collect()} == {i: i // 2 * 2 for i in range(80)}


def test_crowded_sketches_keep_pairs_that_are_similar_enough():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 5000, 400)
    texts = []
    for changes in range(0, 12):  # made up: the same words with ever more of them replaced
        words = base.copy()
        words[rng.choice(len(words), changes, replace=False)] = 9999
        texts.append(" ".join(f"w{w}" for w in words))
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), pa.array(texts)], ["id", "text"])
    fine = np.array([row for out in _sketch_finely(iter([batch])) for row in out.column(1).to_pylist()]).view(np.uint64)
    similar = similarities(pa.array(texts[:1] * len(texts)), pa.array(texts)) >= 0.8
    words = fine.reshape(len(texts), -1, FINE_BITS)
    differing = np.bitwise_count(np.bitwise_or.reduce(words ^ words[:1], axis=2)).sum(axis=1)
    assert similar.sum() > 5
    assert (differing[similar] <= most_differing(0.8, FINE_REGISTERS, FINE_BITS)).all()


def test_links_within_a_task_become_stars():
    u, v = stars(np.array([9, 8, 7, 5, 3]), np.array([8, 7, 6, 4, 3]))
    assert sorted(zip(u.tolist(), v.tolist(), strict=True)) == [(5, 4), (7, 6), (8, 6), (9, 6)]


def test_members_of_several_common_buckets_meet_once(spark):
    fine = [0] * (FINE_REGISTERS * FINE_BITS // 64)
    keys = {1: [10, 20, 30], 2: [20, 30, 40], 3: [10, 20, 30], 4: [40]}
    rows = [(key, i, i, i > 1, fine, own) for i, own in keys.items() for key in own]
    members = spark.createDataFrame(rows, "key long, id long, class_id long, asks boolean, fine array<long>, keys array<long>")
    assert sorted(map(tuple, _asked_pairs(members, 0.8).collect())) == [(2, 1), (3, 1), (3, 2), (4, 2)]
