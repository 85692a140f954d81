"""The raw layer: which fetched document is current for each edition.

A fetch is *valid* when it returned HTTP 200 with a JSON object whose
``matches`` member is a non-empty array. The current document of an edition is
its valid fetch with the latest ``fetched_at``, ties broken by the larger
``fetch_id``. Arrival order (``landed_at``) never matters, and a redelivered
row (same ``fetch_id``) changes nothing, so the result is the same for any
split of the rows into batches and any order of loading.

Scale notes. The landing table is the largest input and one edition (a live
tournament) can hold a large share of its rows. Every per-edition selection
here is an aggregate (``max_by``) rather than a window, so Spark reduces each
edition to one candidate per map task before the shuffle and a hot edition
never lands whole in one task. Payloads are parsed once, on the map side, and
only the winning candidates' text crosses the shuffle. De-duplication of
redelivered rows keys on ``fetch_id`` after the payload is dropped.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalline.functions import json as J

# Rejection reasons, checked in this order.
UNAVAILABLE = "unavailable"
INVALID_JSON = "invalid_json"
NO_MATCHES = "no_matches"

RAW_COLUMNS = ["edition_id", "year", "fetch_id", "fetched_at", "payload"]


def _as_timestamp(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        return F.lit(value).cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


def classify(docs: DataFrame) -> DataFrame:
    """Adds ``reason`` (NULL for a valid fetch), ``is_json`` and ``match_count``.

    ``is_json`` is NULL without a payload; ``match_count`` is the length of the
    ``matches`` array of a JSON object, else NULL.
    """
    payload = F.col("payload")

    def describe(v: Column) -> Column:
        is_object = v.isNotNull() & J.is_object_text(payload)
        return F.struct(F.when(payload.isNotNull(), v.isNotNull()).alias("is_json"),
                        F.when(is_object, F.size(J.member_array(v, "$.matches"))).cast("int").alias("match_count"),
                        F.coalesce(is_object, F.lit(False)).alias("is_object"))

    # Parsed in a projection of its own, so that no column repeats the work.
    described = docs.select("*", J.bind(J.parse(payload), describe).alias("_shape"))
    shape = F.col("_shape")
    reason = (F.when(F.col("http_status").isNull() | (F.col("http_status") != 200)
                     | payload.isNull(), F.lit(UNAVAILABLE))
               .when(~shape["is_object"], F.lit(INVALID_JSON))
               .when(F.coalesce(shape["match_count"], F.lit(0)) <= 0, F.lit(NO_MATCHES)))
    return described.select(*docs.columns, shape["is_json"].alias("is_json"), shape["match_count"].alias("match_count"),
                            reason.alias("reason"))


def landed_by(docs: DataFrame, as_of) -> DataFrame:
    """Rows that had landed at or before ``as_of`` (pushed into the scan)."""
    return docs.where(F.col("landed_at") <= _as_timestamp(as_of))


def _best(ordered_value: Column, when: Column | None = None) -> Column:
    """``max_by`` over valid fetches ordered by (fetched_at, fetch_id)."""
    key = F.struct("fetched_at", "fetch_id")
    if when is not None:
        key = F.when(when, key)
    return F.max_by(ordered_value, key)


def current_documents(docs: DataFrame, as_of=None) -> DataFrame:
    """One row per edition with a valid fetch: its current document.

    Columns are those of the raw layer plus ``match_count``. With ``as_of``,
    only rows landed by then are considered.

    Invalid fetches take part with a NULL ordering key, which ``max_by``
    skips, and editions without any valid fetch are dropped after the
    aggregate. Filtering on validity before the aggregate would let the
    optimizer push the JSON checks into the scan, ahead of any spreading of
    the rows, and parse each document twice.
    """
    if as_of is not None:
        docs = landed_by(docs, as_of)
    c = classify(docs)
    best = (c.groupBy("edition_id")
            .agg(_best(F.struct("year", "fetch_id", "fetched_at", "payload", "match_count"),
                       F.col("reason").isNull()).alias("b"))
            .where(F.col("b").isNotNull()))
    return best.select("edition_id", "b.year", "b.fetch_id", "b.fetched_at", "b.payload",
                       "b.match_count")


def reduced_fetches(docs: DataFrame) -> DataFrame:
    """What a load keeps of its fetches, from one scan: the best valid fetch of each
    edition (``valid``), and every rejected fetch once, without its payload."""
    c = classify(docs)
    valid = F.col("reason").isNull()
    kept = F.struct("edition_id", "year", "fetch_id", "fetched_at", "http_status", "reason", "match_count",
                    F.when(valid, F.col("payload")).alias("payload"))
    key = F.when(valid, F.col("edition_id")).otherwise(F.col("fetch_id"))
    return c.groupBy(valid.alias("valid"), key.alias("_key")).agg(_best(kept).alias("kept")).select("kept.*", "valid")


def raw_editions(docs: DataFrame, as_of=None) -> DataFrame:
    """The raw layer with its declared columns only."""
    return current_documents(docs, as_of).select(*RAW_COLUMNS)


def fetch_log(docs: DataFrame) -> DataFrame:
    """One row per distinct fetch, without the payload, classified."""
    return (classify(docs)
            .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
            .drop("payload")
            .dropDuplicates(["fetch_id"]))


def rejected_fetches(docs: DataFrame) -> DataFrame:
    """Quarantine list: every fetch that cannot be loaded, with its reason."""
    return (fetch_log(docs).where(F.col("reason").isNotNull())
            .select("fetch_id", "edition_id", "fetched_at", "http_status", "reason"))


def describe_fetches(docs: DataFrame) -> DataFrame:
    """Each distinct fetch with its declared columns and the payload's shape."""
    return fetch_log(docs).select("fetch_id", "edition_id", "year", "fetched_at", "landed_at",
                                  "http_status", "is_json", "match_count", "payload_bytes")


def duplicate_fetch_rows(docs: DataFrame) -> DataFrame:
    """Fetch ids delivered more than once, with their number of copies."""
    return (docs.groupBy("fetch_id")
            .agg(F.first("edition_id", ignorenulls=True).alias("edition_id"),
                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def late_fetches(log: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Flags each fetch that another fetch of its edition overtook: one with a
    later ``fetched_at`` that landed earlier.

    Computed without one window over a whole edition, so that a hot edition
    is not sorted in one task: fetches are cut into ``fetched_at`` buckets.
    The earliest landing among later buckets comes from a small per-bucket
    table; within a bucket a window over (edition, bucket) finishes the test.
    """
    micros = F.unix_micros("fetched_at")
    b = log.select("fetch_id", "edition_id", "fetched_at", "landed_at",
                   micros.alias("_t"),
                   F.floor(micros / F.lit(bucket_seconds * 1_000_000)).alias("_b"))
    per_bucket = b.groupBy("edition_id", "_b").agg(F.min("landed_at").alias("_bucket_min"))
    later = _later_bucket_min(per_bucket)
    in_bucket = F.min("landed_at").over(
        _window(["edition_id", "_b"], "_t", 1))
    flagged = (b.withColumn("_in_bucket_min", in_bucket)
               .join(later, ["edition_id", "_b"], "left"))
    overtaken = F.least("_in_bucket_min", "_later_min") < F.col("landed_at")
    return flagged.select("fetch_id", "edition_id",
                          F.coalesce(overtaken, F.lit(False)).alias("is_late"))


def _window(partition: list[str], order: str, start: int):
    """Rows from ``start`` past the current one to the end, by ``order``."""
    return (Window.partitionBy(*partition).orderBy(order)
            .rangeBetween(start, Window.unboundedFollowing))


def _later_bucket_min(per_bucket: DataFrame) -> DataFrame:
    """For each (edition, bucket): the earliest landing in any later bucket."""
    return per_bucket.select(
        "edition_id", "_b",
        F.min("_bucket_min").over(_window(["edition_id"], "_b", 1)).alias("_later_min"))


def edition_fetch_history(docs: DataFrame) -> DataFrame:
    """Per edition: fetch counts, first and last fetch, current fetch, late rows."""
    log = fetch_log(docs)
    late = late_fetches(log)
    valid = F.col("reason").isNull()
    return (log.join(late.drop("edition_id"), "fetch_id")
            .groupBy("edition_id")
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.count_if(valid).alias("valid_fetches"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"),
                 _best(F.col("fetch_id"), valid).alias("current_fetch_id"),
                 F.count_if("is_late").alias("late_rows")))


def unavailable_editions(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Listed editions without any valid fetch, which stop a strict load."""
    per_edition = (fetch_log(docs).groupBy("edition_id")
                   .agg(F.count(F.lit(1)).alias("fetches"),
                        F.count_if(F.col("reason").isNull()).alias("valid_fetches")))
    fetches = F.coalesce(F.col("fetches"), F.lit(0)).cast("long")
    return (catalog.select("edition_id", "competition_code", "year")
            .join(per_edition, "edition_id", "left")
            .where(F.coalesce(F.col("valid_fetches"), F.lit(0)) == 0)
            .select("edition_id", "competition_code", "year", fetches.alias("fetches"),
                    F.when(fetches == 0, F.lit("never_fetched"))
                     .otherwise(F.lit("no_valid_fetch")).alias("reason")))


def count_fetches(reduced: DataFrame) -> DataFrame:
    """Editions and matches among the valid rows of ``reduced_fetches``, and the rejected ones."""
    matches = F.sum(F.when(F.col("valid"), F.col("match_count")))
    return reduced.agg(F.count_if("valid").alias("editions"), F.coalesce(matches, F.lit(0)).alias("matches"),
                       F.count_if(~F.col("valid")).alias("rejected"))


def changed_editions(docs: DataFrame, since) -> DataFrame:
    """Merge plan: editions whose current fetch differs from the one current
    at ``since`` (landed by then), or that had none then.

    Both selections come from one scan and one aggregate.
    """
    since_ts = _as_timestamp(since)
    c = classify(docs)
    valid = F.col("reason").isNull()
    landed_then = valid & (F.col("landed_at") <= since_ts)
    per_edition = (c.groupBy("edition_id")
                   .agg(_best(F.col("fetch_id"), landed_then).alias("old_fetch_id"),
                        _best(F.col("fetch_id"), valid).alias("new_fetch_id"))
                   .where(F.col("new_fetch_id").isNotNull()))
    return (per_edition
            .where(F.col("old_fetch_id").isNull() | (F.col("old_fetch_id") != F.col("new_fetch_id")))
            .select("edition_id",
                    F.when(F.col("old_fetch_id").isNull(), F.lit("added"))
                     .otherwise(F.lit("replaced")).alias("change"),
                    "old_fetch_id", "new_fetch_id"))
