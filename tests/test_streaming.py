"""Continuous load: restarts resume from the checkpoint and a replayed
micro-batch changes nothing."""

import datetime as dt

import pytest

from goalline.plans.layers import Layers
from goalline.sources import raw as rawmod
from goalline.streaming import answers, live

from fixtures import GOLDEN, docs_frame, fetch_row


MARTS = ["standings", "top_scorers", "scoring_trends", "knockout_upsets", "team_records"]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _docs(spark):
    rows = [fetch_row(100 + i, year, year, doc, fetched=i) for i, (year, doc) in enumerate(sorted(GOLDEN.items()))]
    shorter = {**GOLDEN[1990], "matches": GOLDEN[1990]["matches"][:2]}
    # Made-up later fetches: a corrected 1990 document, a late older one, a broken one.
    rows += [fetch_row(300, 1990, 1990, shorter, fetched=40, landed=40),
             fetch_row(301, 1990, 1990, GOLDEN[1990], fetched=30, landed=60),
             fetch_row(302, 1974, 1974, "{oops", fetched=50, landed=50),
             fetch_row(302, 1974, 1974, "{oops", fetched=50, landed=70)]
    return docs_frame(spark, rows)


def test_restart_and_replay(spark, scratch_dir):
    docs = _docs(spark)
    landing = f"{scratch_dir}/landing"
    docs.where("landed_at < '2025-01-02 12:00:00'").coalesce(1).write.parquet(landing, mode="append")
    tables = live.run_available(spark, landing, f"{scratch_dir}/live")
    first = {r["edition_id"]: r["fetch_id"] for r in tables.raw().collect()}
    assert first[1990] == 102 and first[1974] == 101
    # More rows land; a new run resumes from the checkpoint.
    docs.where("landed_at >= '2025-01-02 12:00:00'").coalesce(1).write.parquet(landing, mode="append")
    tables = live.run_available(spark, landing, f"{scratch_dir}/live")
    full = Layers(docs, None)
    assert _rows(tables.raw().select(*rawmod.RAW_COLUMNS)) == _rows(full.raw)
    for name in MARTS:
        assert _rows(tables.mart(name)) == _rows(getattr(full, name)), name
    assert _rows(tables.rejected()) == _rows(rawmod.rejected_fetches(docs))
    # Replaying a batch id with the same rows leaves every table as it was.
    before = {n: _rows(tables.mart(n)) for n in ["standings", "team_records"]}
    tables.process(docs.where("landed_at >= '2025-01-02 12:00:00'"), 1)
    assert {n: _rows(tables.mart(n)) for n in before} == before
    assert tables.rejected().count() == 1
    last = tables.load_log().orderBy("batch_id").collect()[-1]
    assert (last["editions"], last["matches"]) == (4, 11)


def test_newer_document_without_results_removes_rows(spark, scratch_dir):
    tables = live.LiveTables(spark, scratch_dir)
    tables.process(docs_frame(spark, [fetch_row(1, 1990, 1990, GOLDEN[1990])]), 0)
    assert tables.mart("knockout_upsets").count() == 2 and tables.mart("team_records").count() == 3
    unplayed = {"matches": [{"group": "A", "team1": "Alba", "team2": "Brio"}]}
    tables.process(docs_frame(spark, [fetch_row(2, 1990, 1990, unplayed, fetched=1)]), 1)
    assert [tables.mart(name).count() for name in MARTS] == [0] * len(MARTS)


def test_upsets_follow_corrections(spark, scratch_dir):
    """Made-up corrections: of the final, which undoes an upset, then of a group match, which brings one about."""
    def document(group, final):
        return {"matches": [{"group": "A", "team1": "P", "team2": "Q", "score": {"ft": group}},
                            {"round": "Final", "team1": "P", "team2": "Q", "score": {"ft": final}}]}

    tables = live.LiveTables(spark, scratch_dir)
    found = []
    for i, doc in enumerate([document([1, 0], [0, 1]), document([1, 0], [2, 1]), document([0, 1], [2, 1])]):
        tables.process(docs_frame(spark, [fetch_row(i, 5, 2010, doc, fetched=i)]), i)
        found.append([(r["winner"], r["loser"]) for r in tables.mart("knockout_upsets").collect()])
    assert found == [[("Q", "P")], [], [("P", "Q")]]


def test_answers_wait_for_landed_rows(spark, scratch_dir):
    docs = _docs(spark)
    state = answers.RequestAnswers(spark, f"{scratch_dir}/answers")
    base = dt.datetime(2025, 1, 1)
    # Made-up requests: one before any landing, one between fetches, one after all.
    req = spark.createDataFrame(
        [(1, base + dt.timedelta(minutes=30), "standings", 1990, None, None, None, "c", None),
         (2, base + dt.timedelta(hours=45), "scorers", 1990, 1, None, None, "c", None),
         (3, base + dt.timedelta(hours=200), "standings", 1990, None, None, None, "c", None)],
        "request_id long, requested_at timestamp, endpoint string, edition_id long, row_limit int, "
        "export_of string, export_format string, client_id string, user_agent string")
    state.process_requests(req, 0)
    assert state.answers().count() == 0
    state.process_fetches(docs.where("landed_at <= '2025-01-03'"), 0)
    got = {r["request_id"]: (r["fetch_id"], r["status"], r["result_rows"]) for r in state.answers().collect()}
    # Rows read so far landed up to 40 h, so the request at 45 h still waits.
    assert got == {1: (None, 404, 0)}
    state.process_fetches(docs.where("landed_at > '2025-01-03'"), 1)
    got = {r["request_id"]: (r["fetch_id"], r["status"], r["result_rows"]) for r in state.answers().collect()}
    assert got == {1: (None, 404, 0), 2: (300, 200, 1)}
    state.finish()
    got = {r["request_id"]: (r["fetch_id"], r["status"]) for r in state.answers().collect()}
    assert got[3] == (300, 200) and len(got) == 3
    # A later end of the input keeps the answers of the first.
    state.process_requests(req.withColumn("request_id", req.request_id + 10).where("request_id = 13"), 1)
    state.finish()
    assert {r["request_id"] for r in state.answers().collect()} == {1, 2, 3, 13}
