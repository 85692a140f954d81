"""Files written for many export requests at once equal the single exports."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from goalline.operators import reports
from goalline.plans import service
from goalline.plans.layers import Layers
from goalline.schemas import REPORT_REQUESTS
from goalline.session import local_path

from fixtures import golden_catalog, golden_docs


def _file(folder, name):
    with open(os.path.join(local_path(folder), name), encoding="utf-8", newline="") as file:
        return file.read()


def test_many_requests_in_one_write(spark, scratch_dir):
    lay = Layers(golden_docs(spark), golden_catalog(spark))
    at = dt.datetime(2026, 6, 1)
    # Made-up export requests, one logged twice, one for an unknown edition.
    rows = [(1, at, "export", 1990, None, "standings", "csv", "c", None),
            (2, at, "export", 1990, None, "scorers", "json", "c", None),
            (2, at, "export", 1990, None, "scorers", "json", "c", None),
            (3, at, "export", 1974, None, "standings", "json", "c", None),
            (4, at, "export", 777, None, "standings", "csv", "c", None),
            (6, at, "export", None, None, "scorers", "json", "c", None),
            (5, at, "standings", 1990, None, None, None, "c", None)]
    requests = spark.createDataFrame(rows, REPORT_REQUESTS)
    out = f"{scratch_dir}/exports"
    counts = {r["request_id"]: r["records"] for r in service.export_reports(requests, lay, out).collect()}
    assert counts == {1: 3, 2: 3, 3: 4, 4: 0, 6: 0}

    st_order = [F.col("group").asc_nulls_last(), F.col("position")]
    csv_1990 = service.export_csv_lines(reports.standings_for_edition(lay.standings, 1990), st_order)
    assert _file(out, "1.csv").splitlines() == [r["line"] for r in csv_1990.orderBy("line_no").collect()]

    scorers = reports.scorers_for_edition(lay.top_scorers, 1990, 10)
    assert json.loads(_file(out, "2.json")) == [r.asDict() for r in scorers.collect()]
    standings_1974 = reports.standings_for_edition(lay.standings, 1974)
    assert json.loads(_file(out, "3.json")) == [r.asDict() for r in standings_1974.collect()]
    assert _file(out, "4.csv") == "" and json.loads(_file(out, "6.json")) == []
    assert sorted(os.listdir(local_path(out))) == ["1.csv", "2.json", "3.json", "4.csv", "6.json"]
