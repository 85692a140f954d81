"""Match versions, points races, the run log and goal lists on made-up documents."""

import datetime as dt

from goalline.operators import goal_lists, histories
from goalline.plans.layers import Layers

from fixtures import BASE, docs_frame, fetch_row


def match(a, b, ft=None, goals1=(), goals2=(), **more):
    played = {"score": {"ft": ft}} if ft else {}
    return {"round": "Day 1", "team1": a, "team2": b, **played,
            "goals1": [{"name": n, "minute": m} for n, m in goals1],
            "goals2": [{"name": n, "minute": m} for n, m in goals2], **more}


def hours(n):
    return BASE + dt.timedelta(hours=n)


def successive(spark):
    open_, won, lost = (match("Alba", "Brio", ft, group="A") for ft in (None, [1, 0], [0, 1]))
    other = match("Cora", "Dune")
    rows = [fetch_row(1, 7, 2020, {"matches": [open_]}, fetched=0),
            fetch_row(2, 7, 2020, {"matches": [won, other]}, fetched=2),
            fetch_row(2, 7, 2020, {"matches": [won, other]}, fetched=2, landed=60),
            fetch_row(3, 7, 2020, "no json", fetched=3),
            fetch_row(4, 7, 2020, {"matches": [won]}, fetched=4),
            fetch_row(5, 7, 2020, {"matches": [lost, other]}, fetched=30)]
    return docs_frame(spark, rows)


def test_match_versions(spark):
    got = sorted((r.position, r.version, r.valid_from, r.valid_to, r.team1, r.score1_ft)
                 for r in histories.match_versions(successive(spark)).collect())
    assert got == [(1, 1, hours(0), hours(2), "Alba", None), (1, 2, hours(2), hours(30), "Alba", 1),
                   (1, 3, hours(30), None, "Alba", 0),
                   (2, 1, hours(2), hours(4), "Cora", None), (2, 2, hours(30), None, "Cora", None)]


def test_points_race(spark):
    got = sorted((r.fetch_id, r.position, r.team, r.points)
                 for r in histories.edition_points_race(successive(spark)).collect())
    assert got == [(f, p, t, 3 if p == 1 else 0) for f, order in
                   ((2, ("Alba", "Brio")), (4, ("Alba", "Brio")), (5, ("Brio", "Alba"))) for p, t in enumerate(order, 1)]


def test_daily_run_log(spark):
    got = [tuple(r) for r in histories.daily_run_log(successive(spark)).orderBy("run_at").collect()]
    # The first fetch lands before the run of its day, the next three before that of the next day.
    assert got == [(hours(1), 1, 1, 1, 0, 0), (hours(25), 1, 1, 0, 1, 1), (hours(49), 1, 2, 0, 1, 0)]


def test_goal_lists(spark):
    turned = match("Alba", "Brio", [3, 2], [("Ada", 50), ("Ann", 60), ("Abe", "90+1")], [("Bo", 10), ("Bea", 20)])
    ahead = match("Alba", "Brio", [1, 0], [("Ada", 50)])
    gap = match("alba ", "Brio", [2, 1], [("Ada", 50)], [("Bo", 10)])
    lay = Layers(docs_frame(spark, [fetch_row(1, 7, 2020, {"matches": [turned, ahead, gap]})]), persist=False)
    assert [tuple(r) for r in goal_lists.comeback_wins(lay.decided, lay.staged_goals).collect()] == [
        (7, 2020, 1, "Day 1", "Alba", "Brio", 3, 2, 2, 90, "Abe")]
    assert [tuple(r) for r in goal_lists.goal_event_coverage(lay.outcomes, lay.staged_goals).collect()] == [
        (7, 2020, 3, 9, 8, 2, 2 / 3, False)]
    assert [tuple(r) for r in goal_lists.team_name_repairs(lay.staged_matches).collect()] == [("alba ", "Alba", 1, 1)]
