"""Raw-layer laws: validation reasons, best-fetch choice, idempotent and
order-free loads into the stored table."""

import pytest

from goalline.sources import raw as rawmod

from fixtures import docs_frame, fetch_row

GOOD = {"name": "X", "matches": [{"team1": "A", "team2": "B", "score": {"ft": [1, 0]}}]}
NEWER = {"name": "X", "matches": [{"team1": "A", "team2": "B", "score": {"ft": [2, 0]}}]}


def _rows():
    # Made-up fetches, including deliberately broken payloads.
    return [
        fetch_row(1, 10, 2000, GOOD, fetched=1, landed=1),
        fetch_row(2, 10, 2000, NEWER, fetched=5, landed=50),       # late but newest
        fetch_row(3, 10, 2000, GOOD, fetched=3, landed=3),
        fetch_row(3, 10, 2000, GOOD, fetched=3, landed=3),         # redelivered copy
        fetch_row(4, 11, 2001, "{bad", fetched=1),
        fetch_row(5, 11, 2001, "{}", fetched=2),
        fetch_row(6, 11, 2001, '{"matches": []}', fetched=3),
        fetch_row(7, 11, 2001, "[1, 2]", fetched=4),
        fetch_row(8, 11, 2001, None, status=503, fetched=5),
        fetch_row(9, 11, 2001, "<html>error</html>", status=500, fetched=6),
        fetch_row(10, 12, 2002, GOOD, status=None, fetched=1),
        fetch_row(11, 12, 2002, '  {"matches": "x"} ', fetched=2),
        fetch_row(12, 13, 2003, GOOD, fetched=7),
        fetch_row(13, 13, 2003, NEWER, fetched=7),                 # same time: larger id wins
    ]


def test_reasons(spark):
    got = {r["fetch_id"]: r["reason"] for r in rawmod.rejected_fetches(docs_frame(spark, _rows())).collect()}
    assert got == {4: "invalid_json", 5: "no_matches", 6: "no_matches", 7: "invalid_json",
                   8: "unavailable", 9: "unavailable", 10: "unavailable", 11: "no_matches"}


def test_best_fetch(spark):
    got = {r["edition_id"]: r["fetch_id"] for r in rawmod.raw_editions(docs_frame(spark, _rows())).collect()}
    assert got == {10: 2, 13: 13}


def test_as_of_ignores_later_landings(spark):
    import datetime as dt
    from fixtures import BASE
    docs = docs_frame(spark, _rows())
    got = {r["edition_id"]: r["fetch_id"]
           for r in rawmod.raw_editions(docs, BASE + dt.timedelta(hours=10)).collect()}
    assert got == {10: 3, 13: 13}


def _held(store):
    return sorted(tuple(r) for r in store.raw().select(*rawmod.RAW_COLUMNS).collect())


def test_text_around_and_repeated_members(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Made-up payloads: text after the document, a repeated member, white space, two documents.
    texts = ['{"matches": [1]} x', '{"matches": [], "matches": [1, 2]}', ' \t\r\n{"matches": [1]}\n', '{"matches": [1]}{}',
             '{"matches": [1]},"~end~"', "", "null", '"{"']
    docs = docs_frame(spark, [fetch_row(i, i, 2000, t) for i, t in enumerate(texts)])
    got = {r["fetch_id"]: (r["reason"], r["match_count"]) for r in rawmod.classify(docs).collect()}
    bad = ("invalid_json", None)
    assert got == {0: bad, 1: (None, 2), 2: (None, 1), 3: bad, 4: bad, 5: bad, 6: bad, 7: bad}
