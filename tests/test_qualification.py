"""Places still within reach, against every combination of results. All groups are made up."""

import itertools
import random

from goalline.operators import qualification
from goalline.plans.layers import Layers

from fixtures import docs_frame, fetch_row


def every_combination(points, matches, win):
    found = {t: [len(points), 1] for t in points}
    for results in itertools.product([(win, 0), (1, 1), (0, win)], repeat=len(matches)):
        total = dict(points)
        for (a, b), (x, y) in zip(matches, results, strict=True):
            total[a] += x
            total[b] += y
        for t in total:
            others = [total[u] for u in total if u != t]
            found[t] = [min(found[t][0], 1 + sum(p > total[t] for p in others)),
                        max(found[t][1], 1 + sum(p >= total[t] for p in others))]
    return {t: tuple(f) for t, f in found.items()}


def test_places_equal_every_combination():
    choose = random.Random(3)
    for _ in range(150):
        teams = "ABCDEF"[:choose.randint(2, 6)]
        points = {t: choose.randint(0, 7) for t in teams}
        matches = [tuple(choose.sample(teams, 2)) for _ in range(choose.randint(0, 6))]
        win = choose.choice([2, 3])
        assert qualification.group_places(points, matches, win) == every_combination(points, matches, win)


def test_large_group_ends():
    teams = [f"T{i}" for i in range(16)]
    points = {t: 20 + i * 5 % 11 for i, t in enumerate(teams)}
    matches = [(teams[i], teams[(i + step) % 16]) for step in (1, 3) for i in range(16)]
    places = qualification.group_places(points, matches, 3)
    assert all(1 <= best <= worst <= 16 for best, worst in places.values())


def test_outlook(spark):
    def match(group, a, b, score=None):
        return {"group": group, "team1": a, "team2": b} | ({"score": {"ft": score}} if score else {})

    doc = {"matches": [match("A", "P", "Q", [1, 0]), match("A", "P", "R", [2, 0]), match("A", "P", "S", [1, 0]),
                       match("A", "Q", "R", [1, 0]), match("A", "Q", "S", [1, 0]), match("A", "R", "S"),
                       match("B", "P", "Q", [0, 0]), match("C", "X", "Y"), match("C", "X", None), match("D", "Z", "Z")]}
    lay = Layers(docs_frame(spark, [fetch_row(1, 2018, 2018, doc)]), persist=False)
    got = {tuple(r)[1:] for r in qualification.qualification_outlook(lay.staged_matches, lay.standings).collect()}
    assert got == {("A", "P", 9, 0, 1, 1, "through"), ("A", "Q", 6, 0, 2, 2, "through"), ("A", "R", 0, 1, 3, 4, "out"),
                   ("A", "S", 0, 1, 3, 4, "out"), ("C", "X", 0, 1, 1, 2, "through"), ("C", "Y", 0, 1, 1, 2, "through")}
