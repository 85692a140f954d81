"""Near-duplicate classes against a comparison of all pairs. All texts are made up."""

import random
from collections import Counter

from goalline.llm import near_dedup


def bag(text: str) -> Counter:
    words = text.split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1 if words else 0)))


def test_classes_equal_all_pairs(spark):
    choose = random.Random(5)
    texts = []
    for _ in range(12):  # originals with chains of ever more changed copies
        words = [f"w{choose.randint(0, 300)}" for _ in range(choose.randint(20, 200))]
        for _ in range(choose.choice([1, 3, 12])):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(choose.randint(0, 3)):
                words[choose.randrange(len(words))] = f"x{choose.randint(0, 9999)}"
    bags = [bag(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        return i if root[i] == i else find(root[i])
    for i, a in enumerate(bags):
        for j in range(i):
            both = (a & bags[j]).total()
            if both >= 0.8 * (a.total() + bags[j].total() - both):
                one, other = sorted((find(i), find(j)))
                root[other] = one
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert got == {i: find(i) for i in range(len(texts))}
