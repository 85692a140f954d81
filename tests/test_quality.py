"""Data rules pass on clean documents and catch planted defects."""

from pyspark.sql import functions as F

from goalline.operators import quality
from goalline.plans.layers import Layers

from fixtures import catalog_frame, docs_frame, fetch_row, golden_catalog, golden_docs


def _report(lay):
    rel = {"raw_editions": lay.raw, "staged_matches": lay.staged_matches,
           "staged_goals": lay.staged_goals, "tournament_names": lay.tournament_names,
           **lay.marts()}
    return {(r["relation"], r["column"], r["rule"]): r["failures"]
            for r in quality.quality_report(rel).collect()}


def test_clean_documents_pass(spark):
    report = _report(Layers(golden_docs(spark), golden_catalog(spark)))
    assert len(report) == 27
    assert all(v == 0 for v in report.values())


def test_planted_defects(spark):
    doc = {"matches": [
        {"num": 2, "group": "G", "team1": "A", "team2": "B", "score": {"ft": [1, 0]},
         "goals1": [{"minute": 3}]},                      # goal without a scorer
        {"group": None, "score": None, "team1": "C"},     # missing team2; null group and score
        {"group": "G", "team1": "A", "team2": "C", "score": [2, 1]},
    ]}
    lay = Layers(docs_frame(spark, [fetch_row(1, 7, 1998, doc)]), catalog_frame(spark, []))
    report = _report(lay)
    assert report[("staged_goals", "scorer", "not_null")] == 1
    assert report[("staged_matches", "team2", "not_null")] == 1
    assert report[("staged_matches", "match_key", "unique")] == 1
    assert report[("tournament_names", "edition_id", "not_null")] == 0
    m = {r["position"]: r for r in lay.staged_matches.collect()}
    assert m[2]["stage"] == "group" and m[2]["match_group"] is None and m[2]["played"]
    assert m[3]["score1_ft"] is None and m[3]["played"]
    pts = {(r["position"], r["side"]): r["points"] for r in lay.results.collect()}
    assert pts[(3, 1)] == 1 and pts[(3, 2)] == 1
    dup = quality.duplicate_match_keys(lay.staged_matches)
    assert sorted(r["position"] for r in dup.collect()) == [1, 2]
    names = {r["edition_id"]: r["name"] for r in lay.tournament_names.collect()}
    assert names == {7: None}


def test_accepted_values_and_orphans(spark):
    lay = Layers(golden_docs(spark), golden_catalog(spark))
    planted = lay.staged_matches.withColumn(
        "stage", F.when(F.col("position") == 1, F.lit("playoff")).otherwise(F.col("stage")))
    assert [(r["value"], r["rows"]) for r in quality.accepted_value_violations(planted).collect()] \
        == [("playoff", 4)]
    removed = lay.staged_matches.where(F.col("match_key") != "1990-1")
    orphans = quality.orphan_goals(lay.staged_goals, removed)
    assert sorted(r["goal_key"] for r in orphans.collect()) == ["1990-1-1-1", "1990-1-1-2"]
