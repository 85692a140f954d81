"""How documents changed from fetch to fetch: match versions, points races and the daily run log.

Every fetch is parsed once. What follows works on typed match rows or on one small
row per fetch, which are stored first because several steps read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalline.operators import marts, matches, staging
from goalline.operators.ranking import global_row_number
from goalline.session import stored
from goalline.sources import raw as rawmod

# What a match version is compared by.
MATCH_CONTENT = staging.STAGED_MATCH_COLUMNS[staging.STAGED_MATCH_COLUMNS.index("round"):]
HOUR = 3_600_000_000  # microseconds
RUN_HOUR = 1  # daily runs start at 01:00 UTC


def fetched_matches(docs: DataFrame) -> DataFrame:
    """The typed matches of every distinct valid fetch, current or not."""
    valid = rawmod.classify(docs).where(F.col("reason").isNull()).select(*rawmod.RAW_COLUMNS)
    staged = staging.stage_matches(staging.match_elements(valid))
    return stored(staged.select("fetch_id", "fetched_at", *staging.STAGED_MATCH_COLUMNS)
                   .dropDuplicates(["fetch_id", "position"]), "fetched-matches")


def edition_points_race(docs: DataFrame) -> DataFrame:
    """The group tables of every valid fetch, each taken by itself."""
    staged = fetched_matches(docs)
    tables = marts.standings(matches.team_match_results(staged), per=("fetch_id", "edition_id", "year"))
    fetches = staged.where("position = 1").select("fetch_id", "fetched_at")
    return tables.join(fetches, "fetch_id").select(
        "edition_id", "year", "fetch_id", "fetched_at", "match_group", "team", "played", "points", "position")


def match_versions(docs: DataFrame) -> DataFrame:
    """One row per unbroken run of fetches that say the same about a match.

    ``valid_to`` is the time of the first fetch after the run, NULL while it lasts.
    """
    staged = fetched_matches(docs)
    # A valid document has at least one match, so position 1 stands for the fetch.
    fetches = stored(global_row_number(
        staged.where("position = 1").select("edition_id", "fetch_id", "fetched_at"),
        [F.col("edition_id"), F.col("fetched_at"), F.col("fetch_id")], "seq"), "fetch-order")
    following = fetches.select("edition_id", (F.col("seq") - 1).alias("seq"), F.col("fetched_at").alias("next_at"))
    ordered = fetches.join(following, ["edition_id", "seq"], "left").select("fetch_id", "seq", "next_at")
    rows = staged.select("edition_id", "position", "fetch_id", "fetched_at",
                         F.struct(*MATCH_CONTENT).alias("content")).join(ordered, "fetch_id")
    in_time = Window.partitionBy("edition_id", "position").orderBy("seq")
    goes_on = (F.lag("seq").over(in_time) == F.col("seq") - 1) & F.lag("content").over(in_time).eqNullSafe(F.col("content"))
    starts = rows.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    return (starts.withColumn("version", F.sum("starts").over(in_time).cast("int"))
            .groupBy("edition_id", "position", "version")
            .agg(F.min("fetched_at").alias("valid_from"), F.max_by("next_at", "seq").alias("valid_to"),
                 F.min_by("content", "seq").alias("content"))
            .select("edition_id", "position", "version", "valid_from", "valid_to", "content.*"))


def daily_run_log(docs: DataFrame) -> DataFrame:
    """What each daily run would have held, added, replaced and rejected.

    A fetch belongs to the first run at or after it landed; days without fetches
    have a row as well.
    """
    run = F.expr(f"(unix_micros(landed_at) + {24 * HOUR - RUN_HOUR * HOUR - 1}L) div {24 * HOUR}L")
    fetches = stored(rawmod.classify(docs).where(F.col("landed_at").isNotNull())
                      .groupBy("fetch_id", "edition_id", "fetched_at", "match_count", "reason")
                      .agg(F.min(run).alias("run")), "fetch-runs")
    best = (fetches.where(F.col("reason").isNull()).groupBy("edition_id", "run")
            .agg(F.max(F.struct("fetched_at", "fetch_id", "match_count")).alias("best")))
    # At most one row per edition and day is left here.
    by_run = Window.partitionBy("edition_id").orderBy("run")
    held = best.withColumn("held", F.max("best").over(by_run)).withColumn("before", F.lag("held").over(by_run))
    changes = held.groupBy("run").agg(
        F.count_if(F.col("before").isNull()).alias("added"),
        F.count_if(F.col("before.fetch_id") != F.col("held.fetch_id")).alias("replaced"),
        F.sum(F.col("held.match_count") - F.coalesce("before.match_count", F.lit(0))).alias("gained"))
    rejected = fetches.where(F.col("reason").isNotNull()).groupBy("run").agg(F.count(F.lit(1)).alias("rejected"))
    runs = (fetches.agg(F.min("run").alias("first"), F.max("run").alias("last")).where("first IS NOT NULL")
            .select(F.explode(F.sequence("first", "last")).alias("run")))
    log = runs.join(changes, "run", "left").join(rejected, "run", "left").na.fill(0)
    so_far = Window.orderBy("run")  # one row per day
    return log.select(
        F.timestamp_micros(F.col("run") * F.lit(24 * HOUR) + F.lit(RUN_HOUR * HOUR)).alias("run_at"),
        F.sum("added").over(so_far).alias("editions"), F.sum("gained").over(so_far).alias("matches"),
        "added", "replaced", "rejected")
