"""The four hand-written editions and their expected marts."""

import datetime as dt

import pytest

from goalline.plans.layers import Layers
from goalline.operators import reports

from fixtures import golden_catalog, golden_docs


@pytest.fixture(scope="module")
def lay(spark):
    return Layers(golden_docs(spark), golden_catalog(spark))


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_staged_matches(lay):
    m = lay.staged_matches
    assert m.count() == 14
    assert m.where("played").count() == 13
    keys = rows(m.where("edition_id = 1994"), ["match_key", "match_date"])
    assert keys == [("1994-1", dt.date(1994, 6, 1)), ("1994-2", dt.date(1994, 6, 1)),
                    ("1994-4", None), ("1994-73", dt.date(1994, 6, 3))]
    assert lay.outcomes.count() == 13
    assert lay.results.count() == 26


def test_default_name(lay):
    names = dict(rows(lay.tournament_names, ["edition_id", "name"]))
    assert names[1994] == "World Cup 1994"
    assert names[1934] == "Cup 1934"


def test_staged_goals(lay):
    cols = ["goal_key", "team", "scorer", "minute_raw", "minute", "stoppage_offset",
            "is_penalty", "is_owngoal"]
    assert rows(lay.staged_goals, cols) == [
        ("1990-1-1-1", "Alba", "Ada", "10", 10, None, False, False),
        ("1990-1-1-2", "Alba", "Ada", "55", 55, None, True, False),
        ("1990-2-1-1", "Alba", "Cy", "30", 30, None, False, True),
        ("1990-2-2-1", "Cora", "Cy", "90+2", 90, 2, False, False),
        ("1990-3-1-1", "Brio", "Bo", "45", 45, None, False, False),
    ]


def test_standings(lay):
    cols = ["edition_id", "match_group", "team", "played", "won", "drawn", "lost", "goals_for",
            "goals_against", "goal_difference", "points", "position"]
    assert rows(lay.standings, cols) == [
        (1974, "Group 1", "Alba", 1, 1, 0, 0, 1, 0, 1, 2, 1),
        (1974, "Group 1", "Brio", 1, 0, 0, 1, 0, 1, -1, 0, 2),
        (1974, "Group A", "Alba", 1, 0, 1, 0, 2, 2, 0, 1, 1),
        (1974, "Group A", "Brio", 1, 0, 1, 0, 2, 2, 0, 1, 2),
        (1990, "Group A", "Alba", 2, 1, 1, 0, 3, 1, 2, 3, 1),
        (1990, "Group A", "Brio", 2, 1, 0, 1, 1, 2, -1, 2, 2),
        (1990, "Group A", "Cora", 2, 0, 1, 1, 1, 2, -1, 1, 3),
        (1994, "Group A", "Alba", 1, 1, 0, 0, 3, 0, 3, 3, 1),
        (1994, "Group A", "Cora", 1, 0, 0, 1, 0, 3, -3, 0, 2),
        (1994, "Group B", "Brio", 1, 1, 0, 0, 1, 0, 1, 3, 1),
        (1994, "Group B", "Dune", 1, 0, 0, 1, 0, 1, -1, 0, 2),
    ]


def test_top_scorers(lay):
    assert rows(lay.top_scorers, ["edition_id", "player", "team", "goals", "scorer_rank"]) == [
        (1990, "Ada", "Alba", 2, 1), (1990, "Bo", "Brio", 1, 2), (1990, "Cy", "Cora", 1, 3)]


def test_scoring_trends(lay):
    cols = ["edition_id", "matches", "total_goals", "goals_per_match", "draws", "draw_rate",
            "decided_in_extra_time", "decided_on_penalties"]
    assert rows(lay.scoring_trends, cols) == [
        (1934, 2, 3, 1.5, 1, 0.5, 1, 0),
        (1974, 3, 6, 2.0, 1, 0.333, 0, 0),
        (1990, 5, 8, 1.6, 1, 0.2, 1, 1),
        (1994, 3, 5, 1.67, 0, 0.0, 0, 0),
    ]


def test_knockout_upsets_fan_out(lay):
    cols = ["edition_id", "round", "winner", "loser", "score", "decided_by", "winner_group_points",
            "loser_group_points", "winner_group_gd", "loser_group_gd", "points_gap"]
    assert rows(lay.knockout_upsets, cols) == sorted([
        (1974, "Final", "Brio", "Alba", "1-0", "full time", 0, 2, -1, 1, 2),
        (1974, "Final", "Brio", "Alba", "1-0", "full time", 0, 1, -1, 0, 1),
        (1974, "Final", "Brio", "Alba", "1-0", "full time", 1, 2, 0, 1, 1),
        (1990, "Semi-final", "Cora", "Alba", "2-1", "extra time", 1, 3, -1, 2, 2),
        (1990, "Final", "Cora", "Brio", "0-0", "penalties", 1, 2, -1, -1, 1),
        (1994, "Final", "Brio", "Alba", "1-0", "full time", 3, 3, 1, 3, 0),
    ])


def test_team_records(lay):
    cols = ["team", "tournaments", "first_year", "last_year", "played", "won", "drawn", "lost",
            "goals_for", "goals_against", "win_rate"]
    assert rows(lay.team_records, cols) == [
        ("Alba", 4, 1934, 1994, 10, 4, 3, 3, 12, 8, 0.4),
        ("Brio", 3, 1974, 1994, 8, 4, 1, 3, 6, 5, 0.5),
        ("Cora", 2, 1990, 1994, 5, 2, 1, 2, 3, 6, 0.4),
        ("Dune", 2, 1934, 1994, 3, 0, 1, 2, 1, 3, 0.0),
    ]


def test_reports(lay):
    table = reports.standings_for_edition(lay.standings, 1990).collect()
    assert [r["team"] for r in table] == ["Alba", "Brio", "Cora"]
    assert reports.scorers_for_edition(lay.top_scorers, 1990, 0).count() == 0
    assert [r["rank"] for r in reports.scorers_for_edition(lay.top_scorers, 1990, 2).collect()] == [1, 2]
    top = reports.top_upsets(lay.knockout_upsets, 2).collect()
    assert [(r["edition_id"], r["points_gap"]) for r in top] == [(1974, 2), (1990, 2)]
    panel = reports.upset_report(lay.knockout_upsets).collect()
    assert panel[0]["row_no"] == 1 and panel[0]["gap_text"] == "+2"
    assert {r["score_text"] for r in panel} >= {"2-1 (aet)", "0-0 (p)"}
