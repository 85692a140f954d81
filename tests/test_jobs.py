"""Queries over landed tables with expected rows stated by hand.

The documents are the made-up ones of the fixtures; the requests are made up here.
"""

import datetime as dt

import pytest

from goalline.plans import jobs
from goalline.schemas import REPORT_REQUESTS

from fixtures import GOLDEN, docs_frame, fetch_row, golden_catalog, golden_docs

AT = dt.datetime(2026, 6, 1)


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    golden_docs(spark).write.parquet(f"{folder}/edition_docs.parquet")
    golden_catalog(spark).write.parquet(f"{folder}/edition_catalog.parquet")
    asked = [("tournaments", None, None), ("standings", 1990, None), ("standings", 1934, None), ("standings", 5, None),
             ("scorers", 1990, None), ("scorers", 1990, 2), ("scorers", 1990, 0), ("scoring_trends", None, None),
             ("upsets", None, 4), ("upsets", None, -1), ("team_records", None, None), ("export", 1990, None)]
    rows = [(i, AT, endpoint, edition, limit, None, None, "c", None) for i, (endpoint, edition, limit) in enumerate(asked)]
    spark.createDataFrame([*rows, rows[1]], REPORT_REQUESTS).write.parquet(f"{folder}/report_requests.parquet")
    return folder


@pytest.fixture(scope="module")
def faulty(spark, tmp_path_factory):
    """Two matches with one number, a goal without scorer, and a missing team."""
    folder = str(tmp_path_factory.mktemp("faulty"))
    doc = {"matches": [{"num": 1, "team1": "A", "team2": "B", "score": {"ft": [1, 0]}, "goals1": [{"minute": 7}]},
                       {"num": 1, "team1": "A", "score": {"ft": [0, 0]}}]}
    docs_frame(spark, [fetch_row(1, 5, 2000, doc)]).write.parquet(f"{folder}/edition_docs.parquet")
    golden_catalog(spark).write.parquet(f"{folder}/edition_catalog.parquet")
    return folder


def test_serve_report_requests(spark, landed):
    got = {r[0]: r[3:] for r in _rows(jobs.serve_report_requests(spark, landed))}
    assert got == {0: (200, 4), 1: (200, 3), 2: (404, 0), 3: (404, 0), 4: (200, 3), 5: (200, 2), 6: (404, 0), 7: (200, 4),
                   8: (200, 4), 9: (500, 0), 10: (200, 4)}


def test_scorers(spark, landed):
    assert _rows(jobs.all_time_scorers(spark, landed).orderBy("overall_rank")) == [
        ("Ada", "Alba", 1, 2, 1), ("Bo", "Brio", 1, 1, 2), ("Cy", "Cora", 1, 1, 3)]
    assert _rows(jobs.scorer_report(spark, landed, 1990)) == [
        (1, "Ada", "Alba", 2, True), (2, "Bo", "Brio", 1, False), (3, "Cy", "Cora", 1, False)]


def test_team_reports(spark, landed):
    records = {r[0]: r[1:] for r in _rows(jobs.record_report(spark, landed))}
    assert {t: r[:-1] for t, r in records.items()} == {
        "Brio": (3, 8, 4, 1, 3, 50), "Alba": (4, 10, 4, 3, 3, 40), "Cora": (2, 5, 2, 1, 2, 40), "Dune": (2, 3, 0, 1, 2, 0)}
    assert [r[-1] for r in records.values()] == [True, False, False, False]
    per_edition = {r["edition_id"]: tuple(r)[3:] for r in jobs.team_edition_records(spark, landed).where("team = 'Brio'").collect()}
    assert per_edition == {1974: (3, 1, 1, 1, 3, 3), 1990: (3, 1, 0, 2, 1, 2), 1994: (2, 2, 0, 0, 2, 0)}


def test_group_tables(spark, landed):
    got = _rows(jobs.group_tables(spark, landed).where("edition_id = 1990"))
    assert got == [(1990, 1990, "Group A", 1, "Alba", 2, 1, 1, 0, 2, "+2", 3, False, False),
                   (1990, 1990, "Group A", 2, "Brio", 2, 1, 0, 1, -1, "-1", 2, False, False),
                   (1990, 1990, "Group A", 3, "Cora", 2, 0, 1, 1, -1, "-1", 1, False, False)]


def test_lists_and_summaries(spark, landed):
    assert _rows(jobs.list_tournaments(spark, landed).select("year", "name")) == [
        (1934, "Cup 1934"), (1974, "Cup 1974"), (1990, "Cup 1990"), (1994, "World Cup 1994")]
    assert [r["year"] for r in jobs.trend_series(spark, landed).collect()] == [*GOLDEN]
    summary = {r["edition_id"]: tuple(r)[2:] for r in jobs.edition_summary(spark, landed).collect()}
    assert summary[1990] == (5, 8, "1.60", 1, 20)
    assert tuple(jobs.load_summary(spark, landed).first()) == (4, 14, 0)


def test_rebuild_marts(spark, landed):
    assert sorted(_rows(jobs.rebuild_marts(spark, landed))) == [
        ("knockout_upsets", 6, 0), ("scoring_trends", 4, 0), ("standings", 11, 0), ("team_records", 4, 0), ("top_scorers", 3, 0)]


def test_rules_name_the_faults(spark, faulty):
    failed = {(r["relation"], r["column"]): r["failures"] for r in jobs.quality_report(spark, faulty).where("NOT passed").collect()}
    assert failed == {("staged_matches", "team2"): 1, ("staged_matches", "match_key"): 1, ("staged_goals", "scorer"): 1,
                      ("top_scorers", "player"): 1, ("team_records", "team"): 1}
    assert len(_rows(jobs.not_null_violations(spark, faulty))) == 19
    assert ("staged_matches", "match_key", "5-1", 2) in _rows(jobs.unique_violations(spark, faulty))
    assert [r["goal_key"] for r in jobs.goals_without_scorer(spark, faulty).collect()] == ["5-1-1-1"]
    assert not spark._jsc.sc().getPersistentRDDs().size()
