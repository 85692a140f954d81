"""Spelling variants against a comparison of all words. All words are made up."""

import random

from goalline.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b))) and len(b) - len(a) == 1


def brute_force(counts: dict[str, int], factor: int) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= factor * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {w: (form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


def test_variants_equal_brute_force(spark):
    letters = random.Random(0)
    counts = {"".join(letters.choices("abß", k=letters.randint(1, 6))): letters.choice([1, 1, 2, 10, 40, 100, 3000])
              for _ in range(400)}
    rows = [(w, n, "x", 1) for w, n in counts.items()] + [(None, 3, "x", 1), ("", 5, "x", 1), ("aab", None, "x", 1)]
    words = spark.createDataFrame(rows, "word string, n long, prefix string, kind int")
    expected = brute_force(counts, 10)
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(words).collect()}
    assert got == expected
    assert any(v[0] and v[1] != v[0] for v in expected.values())  # some forms have forms of their own
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_words_of_texts(spark):
    texts = ["Überall überALL Éa1bc", None, "", "x" * 100_000, "ÄPFEL-Mus mus"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    runs = sorted((r.doc_id, r.word) for r in spelling.letter_runs(docs, 2).collect())
    assert runs == [(0, "bc"), (0, "Éa"), (0, "Überall"), (0, "überall"), (3, "x" * 100_000), (4, "mus"), (4, "mus"),
                    (4, "Äpfel")]
    words = spelling.count_words(spelling.letter_runs(docs), least_letters=3)
    assert [tuple(r) for r in words.collect()] == [("mus", 2)]
