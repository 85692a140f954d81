"""Elo replay against a brute-force fold, sketches against exact counts, and
the held-out model split."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from goalline.operators import model, ratings
from goalline.plans.layers import Layers
from goalline.sources import tables


def _brute_force_elo(rows):
    """Ratings by team, and after each edition by team and edition."""
    rating, played, last, history = {}, {}, {}, {}
    for r in sorted(rows, key=lambda r: (r["match_date"], r["edition_id"], r["position"])):
        r1, r2 = rating.get(r["team1"], 1500.0), rating.get(r["team2"], 1500.0)
        d = 20 * (r["s"] - 1 / (1 + 10 ** ((r2 - r1) / 400)))
        rating[r["team1"]], rating[r["team2"]] = r1 + d, r2 - d
        for t in (r["team1"], r["team2"]):
            played[t] = played.get(t, 0) + 1
            last[t] = r["match_date"]
            before = history.get((t, r["edition_id"]), (0, 0))
            history[t, r["edition_id"]] = (round(rating[t], 9), before[1] + 1, last[t])
    return {t: (round(rating[t], 9), played[t], last[t]) for t in rating}, history


def test_elo_small_chunks_equal_fold(spark):
    day = dt.date(2000, 1, 1)
    # Made-up outcomes; includes a draw, a same-team row and rows without scores.
    rows = [
        (1, 1, day, "A", "B", 2, 0, "A"), (1, 2, day, "C", "D", 1, 1, None),
        (1, 3, day + dt.timedelta(1), "A", "C", 0, 1, "C"), (2, 1, day, "B", "D", 3, 3, "D"),
        (2, 2, day + dt.timedelta(2), "A", "A", 1, 0, "A"), (2, 3, None, "A", "B", 1, 0, "A"),
        (2, 4, day + dt.timedelta(3), "B", "C", None, 0, None), (3, 1, day + dt.timedelta(4), "D", "A", 0, 2, "A"),
    ]
    outcomes = spark.createDataFrame(
        [(*r, 1990 + r[0]) for r in rows], "edition_id long, position int, match_date date, team1 string, team2 string, "
                                           "goals1 int, goals2 int, winner string, year int")
    want, history = _brute_force_elo(ratings.rated_matches(outcomes).collect())
    got = {r["team"]: (round(r["rating"], 9), r["rated_matches"], r["last_match_date"])
           for r in ratings.elo_ratings(outcomes, window_size=2).collect()}
    assert got == want
    for size in (2, 100):
        rows = ratings.rating_history(outcomes, window_size=size).collect()
        assert {(r["team"], r["edition_id"]): (round(r["rating"], 9), *r[4:]) for r in rows} == history
        assert all(r["year"] == 1990 + r["edition_id"] for r in rows)
    assert sum(v[0] for v in got.values()) / len(got) == pytest.approx(1500.0)


def test_connected_teams(spark):
    # Made-up matches: a long chain, a pair of its own, and the chain's ends in another window.
    chain = [(0, f"t{i:02}", f"t{i + 1:02}") for i in range(20)] + [(0, "x", "y"), (1, "t20", "t00"), (1, "x", "t05")]
    groups = ratings.connected_teams(spark.createDataFrame(chain, "window long, team1 string, team2 string"))
    got = {(r["window"], r["team"]): r["group"] for r in groups.collect()}
    assert got == {**{(0, f"t{i:02}"): "t00" for i in range(21)}, (0, "x"): "x", (0, "y"): "x",
                   (1, "t20"): "t00", (1, "t00"): "t00", (1, "x"): "t05", (1, "t05"): "t05"}


@pytest.fixture(scope="module")
def lay(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    return Layers(tables.read_edition_docs(spark, root), tables.read_edition_catalog(spark, root))


def test_model_splits_by_edition(lay):
    ex = model.knockout_examples(lay.decided, lay.standings)
    per_edition = ex.groupBy("edition_id").agg(F.countDistinct("split").alias("k"))
    assert per_edition.where("k > 1").count() == 0
    result = {r["split"]: r for r in model.knockout_outcome_model(lay.decided, lay.standings).collect()}
    assert set(result) == {"train", "held_out"}
    assert 0.0 <= result["held_out"]["accuracy"] <= 1.0
