"""Laws that hold on any input, checked on the sf0.01 and odd tables."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from goalline.operators import matches, reports
from goalline.plans.layers import Layers
from goalline.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lay(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    return Layers(tables.read_edition_docs(spark, root), tables.read_edition_catalog(spark, root))


def test_standings_add_up(lay):
    s = lay.standings
    assert s.where(F.col("won") + F.col("drawn") + F.col("lost") != F.col("played")).count() == 0
    w = Window.partitionBy("edition_id", "match_group")
    gaps = s.withColumn("n", F.count(F.lit(1)).over(w)).groupBy("edition_id", "match_group", "n").agg(
        F.min("position").alias("lo"), F.max("position").alias("hi"),
        F.countDistinct("position").alias("k"))
    assert gaps.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("k") != F.col("n"))).count() == 0


def test_sides_balance(lay):
    sides = matches.match_sides(lay.staged_matches).agg(
        F.sum("goals_for").alias("f"), F.sum("goals_against").alias("a")).first()
    assert sides["f"] == sides["a"]
    results = lay.results.groupBy("result").count()
    counts = {r["result"]: r["count"] for r in results.collect()}
    assert counts.get("win", 0) == counts.get("loss", 0)


def test_team_records_add_up(lay):
    r = lay.team_records.where(F.col("team").isNotNull())
    assert r.where(F.col("won") + F.col("drawn") + F.col("lost") != F.col("played")).count() == 0
    totals = lay.team_records.agg(F.sum("won").alias("w"), F.sum("lost").alias("l")).first()
    decided = lay.outcomes.where(F.col("winner").isNotNull() & F.col("team1").isNotNull()
                                 & F.col("team2").isNotNull()).count()
    assert totals["w"] >= decided and totals["l"] >= decided
    per_edition = lay.team_edition_records.groupBy("team").agg(
        F.count(F.lit(1)).alias("t"), F.sum("played").alias("p"))
    joined = per_edition.join(lay.team_records, per_edition.team.eqNullSafe(lay.team_records.team))
    assert joined.where((F.col("t") != F.col("tournaments")) | (F.col("p") != F.col("played"))).count() == 0


def test_relative_scoring_peaks_at_one(lay):
    rel = reports.relative_scoring(lay.scoring_trends)
    assert rel.agg(F.max("relative")).first()[0] == pytest.approx(1.0)


def test_scorer_ranks_are_dense(lay):
    s = lay.top_scorers.groupBy("edition_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("scorer_rank").alias("hi"),
        F.countDistinct("scorer_rank").alias("k"))
    assert s.where((F.col("hi") != F.col("n")) | (F.col("k") != F.col("n"))).count() == 0
