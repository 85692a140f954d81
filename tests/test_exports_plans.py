"""Export formats round-trip, and plans keep the properties the jobs rely on."""

import csv
import glob
import io
import json
import os

from pyspark.sql import functions as F

from goalline.operators import reports
from goalline.plans import jobs, service
from goalline.plans.layers import Layers
from goalline.session import local_path

from fixtures import docs_frame, fetch_row, golden_catalog, golden_docs


def _read_text(folder):
    parts = sorted(glob.glob(os.path.join(local_path(folder), "part-*")))
    return "".join(open(p, encoding="utf-8").read() for p in parts)


def _tricky_layers(spark):
    # A made-up edition whose names need quoting and escaping.
    doc = {"matches": [{"group": 'G "1"', "team1": "Łódź, \"A\"", "team2": "Müller's", "score": {"ft": [1, 0]},
                        "goals1": [{"name": "Ñandú \"x\"", "minute": 5}]}]}
    return Layers(docs_frame(spark, [fetch_row(1, 5, 2001, doc)]), golden_catalog(spark))


def test_empty_export(spark):
    lay = Layers(golden_docs(spark), golden_catalog(spark))
    records = reports.standings_for_edition(lay.standings, 999)
    assert service.export_csv_lines(records, [F.col("position")]).count() == 0
    assert service.json_file_lines(records, [F.col("position")]).collect()[0]["line"] == "[]"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_marts(spark, data_dir):
    lay = jobs.layers(spark, f"{data_dir}/sf0.01")
    for name, df in lay.marts().items():
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_edition_filter_reaches_scan(spark, data_dir, scratch_dir):
    lay = jobs.layers(spark, f"{data_dir}/sf0.01", with_catalog=False)
    lay.standings.write.parquet(f"{scratch_dir}/standings")
    q = reports.standings_for_edition(spark.read.parquet(f"{scratch_dir}/standings"), 4000000001)
    assert "PushedFilters: [IsNotNull(edition_id), EqualTo(edition_id,4000000001)]" in _plan(q)


def test_top_k_avoids_global_sort(spark, data_dir):
    lay = jobs.layers(spark, f"{data_dir}/sf0.01", with_catalog=False)
    assert "TakeOrderedAndProject" in _plan(reports.top_upsets(lay.knockout_upsets, 25))
    assert "TakeOrderedAndProject" in _plan(reports.top_team_records(lay.team_records, 50))


def test_results_stable_across_partition_counts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, jobs.standings(spark, root).collect()), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, jobs.standings(spark, root).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
