"""Requests that a cache could have answered. All requests are made up."""

import datetime as dt

from goalline.plans import service


def test_hits_across_days(spark):
    day = dt.timedelta(days=1)
    at = dt.datetime(2026, 1, 1, 12)
    rows = [
        (1, "standings", 7, at, None, 100), (2, "standings", 7, at, 5, 100),          # the limit does not matter: hit
        (3, "standings", 7, at + day, None, 200), (4, "standings", 7, at + 3 * day, None, 200),  # new document, hit
        (5, "standings", 7, at + 4 * day, None, 100),                                 # back to the old one: no hit
        (6, "scorers", 7, at, None, 100), (7, "scorers", 7, at + day, 10, 100),       # ten is the default: hit
        (8, "scorers", 7, at + day, 3, 100),
        (9, "standings", None, at, None, None), (10, "standings", None, at + day, None, None),   # not found twice: hit
        (11, "standings", 8, at, None, None), (12, "standings", 8, at, None, None), (13, "standings", 8, at, None, 300),
    ]
    req = spark.createDataFrame(rows, "request_id long, endpoint string, edition_id long, requested_at timestamp, "
                                      "row_limit int, fetch_id long")
    got = {(r["endpoint"], r["edition_id"]): tuple(r)[2:] for r in service.cached_requests(req).collect()}
    assert got == {("standings", 7): (5, 2, 2, 0.4), ("scorers", 7): (3, 1, 1, 1 / 3), ("standings", None): (2, 1, 0, 0.5),
                   ("standings", 8): (3, 1, 1, 1 / 3)}
