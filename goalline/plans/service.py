"""The report service as batch jobs: answer logged requests, produce export
files, and answer requests as of their own time.

Requests are many and skewed (a few dashboards and the live edition dominate),
so they are never grouped by edition or client. Per-edition figures are
aggregated first (one row per edition) and joined to the requests; only
requests that name an edition take part in that join, so the many requests
without an edition never pile up on the NULL key. Adaptive execution splits a
hot edition's share of requests across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalline.operators import asof, documents, reports
from goalline.plans.layers import Layers
from goalline.session import stored
from goalline.sources import sinks
from goalline.sources.named_files import write_files

EDITION_ENDPOINTS = ["standings", "scorers"]
DEFAULT_LIMITS = {"scorers": reports.DEFAULT_SCORER_LIMIT,
                  "upsets": reports.DEFAULT_UPSET_LIMIT,
                  "team_records": reports.DEFAULT_RECORD_LIMIT}


def effective_limit(endpoint: Column, row_limit: Column) -> Column:
    default = F.lit(None).cast("int")
    for name, value in DEFAULT_LIMITS.items():
        default = F.when(endpoint == name, F.lit(value)).otherwise(default)
    return F.coalesce(row_limit, default).cast("long")


def _status(endpoint: Column, limit: Column, rows: Column) -> Column:
    return (F.when(endpoint.isin(EDITION_ENDPOINTS) & (rows == 0), F.lit(404))
             .when(endpoint.isin("upsets", "team_records") & (limit < 0), F.lit(500))
             .otherwise(F.lit(200)))


def _limited(limit: Column, available: Column) -> Column:
    return F.when(limit <= 0, F.lit(0).cast("long")).otherwise(F.least(limit, available))


def serve_report_requests(requests: DataFrame, lay: Layers) -> DataFrame:
    """Status and result size of every logged (non-export) request, answered
    from the marts built from all fetch rows."""
    req = (requests.dropDuplicates(["request_id"]).where(F.col("endpoint") != "export")
           .withColumn("_limit", effective_limit(F.col("endpoint"), F.col("row_limit"))))
    per_edition = (lay.standings.select("edition_id", F.lit(1).alias("s"), F.lit(0).alias("c"))
                   .unionByName(lay.top_scorers.select("edition_id", F.lit(0).alias("s"),
                                                      F.lit(1).alias("c")))
                   .groupBy("edition_id")
                   .agg(F.sum("s").cast("long").alias("_standings"),
                        F.sum("c").cast("long").alias("_scorers")))
    # One-row table of global sizes (bounded, so broadcast).
    sizes = (lay.tournament_names.select(F.lit(1).alias("t"), F.lit(0).alias("r"),
                                         F.lit(0).alias("u"), F.lit(0).alias("k"))
             .unionByName(lay.scoring_trends.select(F.lit(0).alias("t"), F.lit(1).alias("r"),
                                                   F.lit(0).alias("u"), F.lit(0).alias("k")))
             .unionByName(lay.knockout_upsets.select(F.lit(0).alias("t"), F.lit(0).alias("r"),
                                                    F.lit(1).alias("u"), F.lit(0).alias("k")))
             .unionByName(lay.team_records.select(F.lit(0).alias("t"), F.lit(0).alias("r"),
                                                 F.lit(0).alias("u"), F.lit(1).alias("k")))
             .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(f"_{c}")
                    for c in ("t", "r", "u", "k")])
             .withColumn("_one", F.lit(1)))
    with_edition = (req.where(F.col("endpoint").isin(EDITION_ENDPOINTS))
                    .join(per_edition, "edition_id", "left"))
    without = (req.where(~F.col("endpoint").isin(EDITION_ENDPOINTS))
               .withColumn("_standings", F.lit(None).cast("long"))
               .withColumn("_scorers", F.lit(None).cast("long")))
    both = (with_edition.unionByName(without).withColumn("_one", F.lit(1))
            .join(F.broadcast(sizes), "_one"))
    e, limit = F.col("endpoint"), F.col("_limit")
    rows = (F.when(e == "tournaments", F.col("_t"))
             .when(e == "standings", F.coalesce(F.col("_standings"), F.lit(0).cast("long")))
             .when(e == "scorers", _limited(limit, F.coalesce(F.col("_scorers"), F.lit(0).cast("long"))))
             .when(e == "scoring_trends", F.col("_r"))
             .when(e == "upsets", _limited(limit, F.col("_u")))
             .when(e == "team_records", _limited(limit, F.col("_k"))))
    return both.select("request_id", "endpoint", "edition_id",
                       _status(e, limit, rows).alias("status"), rows.alias("result_rows"))


REQUEST_FIGURES = {"_standings": documents.standings_rows, "_scorers": documents.scorer_rows}


def edition_requests(requests: DataFrame) -> DataFrame:
    """Distinct standings and scorers requests."""
    return (requests.dropDuplicates(["request_id"])
            .where(F.col("endpoint").isin(EDITION_ENDPOINTS))
            .select("request_id", "edition_id", "endpoint", "requested_at", "row_limit"))


def answer_from_figures(req: DataFrame, figures: DataFrame) -> DataFrame:
    """Answers for edition requests, given the figures of valid fetches
    (``fetch_id, edition_id, fetched_at, landed_at, _standings, _scorers``)
    that had landed by each request's time."""
    chosen = asof.best_fetch_as_of(figures.select("edition_id", "fetch_id", "fetched_at", "landed_at"),
                                   req.where(F.col("edition_id").isNotNull()),
                                   "request_id", "requested_at")
    limit = effective_limit(F.col("endpoint"), F.col("row_limit"))
    answered = (req.join(chosen, "request_id", "left")
                .join(figures.select("fetch_id", "_standings", "_scorers"), "fetch_id", "left"))
    e = F.col("endpoint")
    zero = F.lit(0).cast("long")
    rows = (F.when(e == "standings", F.coalesce(F.col("_standings").cast("long"), zero))
             .when(e == "scorers", _limited(limit, F.coalesce(F.col("_scorers").cast("long"), zero))))
    return answered.select("request_id", "edition_id", "fetch_id",
                           _status(e, limit, rows).alias("status"), rows.alias("result_rows"))


def answer_requests_as_of(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Each edition request answered from the document current at its time.

    The current fetch per request comes from an as-of lookup over valid
    fetches; the answer's size comes from figures computed inside each
    document, so only the small figure rows are joined to requests.
    """
    figures = documents.fetch_figures(docs, REQUEST_FIGURES)
    return answer_from_figures(edition_requests(requests), figures)


BUCKET = 86_400_000_000  # microseconds: requests of one key and day are ordered together


def cached_requests(req: DataFrame) -> DataFrame:
    """How many of the requests a cache could have answered, by endpoint and edition.

    ``req`` has request_id, endpoint, edition_id, requested_at, row_limit and the
    ``fetch_id`` of the document that answered, NULL for none. An answer is kept for
    each endpoint, edition and limit until another document answers the same request.

    Requests are ordered within each day. Only the first and last of a key's day
    take part in the order of days, so a busy edition is never sorted in one task.
    """
    limit = F.when(F.col("endpoint") == "scorers", effective_limit(F.col("endpoint"), F.col("row_limit")))
    day = F.floor(F.unix_micros("requested_at") / BUCKET)
    answer, order = F.struct("fetch_id"), F.struct("requested_at", "request_id")  # the struct holds a NULL as well
    keys = ["endpoint", "edition_id", "limit"]
    in_day = Window.partitionBy(*keys, "day").orderBy("requested_at", "request_id")
    rows = stored(req.withColumn("limit", limit).withColumn("day", day)
                  .withColumn("hit", F.coalesce(F.lag(answer).over(in_day) == answer, F.lit(False)).cast("long")),
                  "ordered-requests")
    days = rows.groupBy(*keys, "day").agg(F.min_by(answer, order).alias("first"), F.max_by(answer, order).alias("last"))
    before = F.lag("last").over(Window.partitionBy(*keys).orderBy("day"))
    across = days.withColumn("before", before).where("before <=> first AND before IS NOT NULL")
    none = F.lit(None).cast("long").alias("fetch_id")
    counted = (rows.select("endpoint", "edition_id", "fetch_id", F.lit(1).alias("request"), "hit")
               .unionByName(across.select("endpoint", "edition_id", none, F.lit(0).alias("request"), F.lit(1).alias("hit"))))
    return (counted.groupBy("endpoint", "edition_id")
            .agg(F.sum("request").alias("requests"), F.sum("hit").alias("hits"),
                 F.count_distinct("fetch_id").alias("documents"))
            .withColumn("hit_rate", F.col("hits") / F.col("requests")))


def report_cache_savings(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """What a cache would have saved, had it kept each report until its edition's document changed."""
    req = stored(edition_requests(requests), "edition-requests")
    chosen = asof.best_fetch_as_of(documents.fetch_figures(docs, {}).drop("match_count"),
                                   req.where(F.col("edition_id").isNotNull()), "request_id", "requested_at")
    return cached_requests(req.join(chosen.select("request_id", "fetch_id"), "request_id", "left"))


# ---- exports ---------------------------------------------------------------------

def export_records(lay: Layers, edition_id: int, which: str) -> DataFrame:
    if which == "standings":
        return reports.standings_for_edition(lay.standings, edition_id)
    if which == "scorers":
        return reports.scorers_for_edition(lay.top_scorers, edition_id, reports.DEFAULT_SCORER_LIMIT)
    raise ValueError(f"unknown export {which!r}")


def _numbered_records(records: DataFrame, order: list) -> DataFrame:
    """Row numbers over one edition's export (bounded, so one ordered window)."""
    return records.withColumn("_no", F.row_number().over(Window.orderBy(*order)))


def export_csv_lines(records: DataFrame, order: list[str]) -> DataFrame:
    """``(line_no, line)``: the header, then one quoted line per record; no
    lines at all when there are no records."""
    cols = records.columns
    body = _numbered_records(records, order).select(
        (F.col("_no") + 1).cast("int").alias("line_no"), sinks.csv_line(cols).alias("line"))
    header = records.limit(1).select(F.lit(1).alias("line_no"),
                                     F.lit(sinks.csv_header(cols)).alias("line"))
    return header.unionByName(body)


def export_json_records(records: DataFrame, order: list[str]) -> DataFrame:
    """``(record_no, record)`` with each record as JSON text, NULLs kept."""
    return _numbered_records(records, order).select(
        F.col("_no").cast("int").alias("record_no"), sinks.json_record(records.columns).alias("record"))


def json_file_lines(records: DataFrame, order: list[str]) -> DataFrame:
    """The lines of a JSON array file with two-space indentation."""
    numbered = _numbered_records(records, order)
    total = records.count()
    item = F.concat(F.lit("  {\n"), sinks.json_member_lines(records.columns), F.lit("\n  }"),
                    F.when(F.col("_no") < total, F.lit(",")).otherwise(F.lit("")))
    spark = records.sparkSession
    if total == 0:
        return spark.createDataFrame([(1, "[]")], "line_no int, line string")
    edges = spark.createDataFrame([(0, "["), (total + 1, "]")], "line_no int, line string")
    return edges.unionByName(numbered.select(F.col("_no").cast("int").alias("line_no"),
                                             item.alias("line")))


def report_contents(lay: Layers) -> DataFrame:
    """What the export of each edition holds: edition_id, export_of, records, csv, json.

    A report has at most as many lines as one document has teams, or ten scorers.
    """
    def rows(table: DataFrame, which: str, number: Column, columns: list[str]) -> DataFrame:
        item = F.concat(F.lit("  {\n"), sinks.json_member_lines(columns), F.lit("\n  }"))
        return table.select("edition_id", F.lit(which).alias("export_of"), F.lit(sinks.csv_header(columns)).alias("header"),
                            F.struct(number.alias("no"), sinks.csv_line(columns).alias("csv"), item.alias("json")).alias("row"))

    in_order = Window.partitionBy("edition_id").orderBy(F.col("group").asc_nulls_last(), "position")
    standings = rows(lay.standings.withColumnRenamed("match_group", "group"), "standings", F.row_number().over(in_order),
                     reports.STANDINGS_REPORT_COLUMNS)
    scorers = rows(lay.top_scorers.where(F.col("scorer_rank") <= reports.DEFAULT_SCORER_LIMIT)
                   .withColumnRenamed("scorer_rank", "rank"), "scorers", F.col("rank").cast("int"),
                   ["rank", "player", "team", "goals"])
    grouped = (standings.unionByName(scorers).groupBy("edition_id", "export_of", "header")
               .agg(F.array_sort(F.collect_list("row")).alias("rows")))
    return grouped.select(
        "edition_id", "export_of", F.size("rows").cast("long").alias("records"),
        F.concat("header", F.lit("\n"), F.array_join("rows.csv", "\n"), F.lit("\n")).alias("csv"),
        F.concat(F.lit("[\n"), F.array_join("rows.json", ",\n"), F.lit("\n]\n")).alias("json"))


def export_reports(requests: DataFrame, lay: Layers, out_root: str | None = None) -> DataFrame:
    """Every export request with its record count.

    With ``out_root``, each request also gets its file, ``<request_id>.csv`` or
    ``<request_id>.json``. Without records the CSV file is empty and the JSON file
    holds an empty array.
    """
    req = (requests.dropDuplicates(["request_id"]).where(F.col("endpoint") == "export")
           .select("request_id", "edition_id", "export_of", "export_format"))
    contents = stored(report_contents(lay), "report-contents")
    keys = ["edition_id", "export_of"]
    if out_root:
        is_csv = F.col("export_format") == "csv"
        content = F.when(is_csv, F.coalesce("csv", F.lit(""))).otherwise(F.coalesce("json", F.lit("[]\n")))
        name = F.concat_ws(".", F.col("request_id").cast("string"), F.when(is_csv, "csv").otherwise("json"))
        write_files(req.join(contents, keys, "left").select(name.alias("name"), content.alias("content")), out_root)
    return req.join(contents.select(*keys, "records"), keys, "left").select(
        "request_id", *keys, "export_format", F.coalesce("records", F.lit(0)).alias("records"))
