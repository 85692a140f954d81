"""Per-document figures computed inside each row.

Higher-order functions (``filter``, ``transform``, ``aggregate``) walk a
document's parsed ``matches`` array in place, so figures for every fetch of
every edition need no explode and no shuffle of payloads; redelivered copies
are removed afterwards on the small result rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalline.functions import json as J
from goalline.sources import raw as rawmod


def _decided_goals(m: Column) -> Column:
    g1 = F.coalesce(J.lenient_integer(m, "$.score.et[0]"), J.lenient_integer(m, "$.score.ft[0]"))
    g2 = F.coalesce(J.lenient_integer(m, "$.score.et[1]"), J.lenient_integer(m, "$.score.ft[1]"))
    return (g1 + g2).cast("long")


def _played(arr: Column) -> Column:
    return F.filter(arr, lambda m: J.member_exists(m, "$.score"))


def played_count(arr: Column) -> Column:
    """Matches with a ``score`` member (even JSON null)."""
    return F.size(_played(arr))


def goal_total(arr: Column) -> Column:
    """Decided goals over played matches whose two scores are known (0 if none)."""
    return F.aggregate(F.transform(_played(arr), _decided_goals), F.lit(0).cast("long"),
                       lambda acc, x: acc + F.coalesce(x, F.lit(0).cast("long")))


def standings_rows(arr: Column) -> Column:
    """Number of group-table rows the document yields: distinct (group, team)
    pairs over played group-stage matches."""
    group_played = F.filter(arr, lambda m: J.member_exists(m, "$.group") & J.member_exists(m, "$.score"))
    pairs = F.flatten(F.transform(group_played, lambda m: F.array(
        F.struct(J.member_text(m, "$.group").alias("g"), J.member_text(m, "$.team1").alias("t")),
        F.struct(J.member_text(m, "$.group").alias("g"), J.member_text(m, "$.team2").alias("t")))))
    return F.size(F.array_distinct(pairs))


def scorer_rows(arr: Column) -> Column:
    """Number of scorer-table rows: distinct (scorer, team) pairs over listed
    goals that are not own goals."""
    def side_goals(m, side: int):
        team = J.member_text(m, f"$.team{side}")
        goals = F.coalesce(J.member_array(m, f"$.goals{side}"), F.array().cast("array<variant>"))
        kept = F.filter(goals, lambda g: ~J.json_true(g, "$.owngoal"))
        return F.transform(kept, lambda g: F.struct(J.member_text(g, "$.name").alias("p"),
                                                    team.alias("t")))
    pairs = F.flatten(F.transform(arr, lambda m: F.concat(side_goals(m, 1), side_goals(m, 2))))
    return F.size(F.array_distinct(pairs))


def fetch_figures(docs: DataFrame, figures: dict[str, callable]) -> DataFrame:
    """Each distinct valid fetch with the named figures of its document.

    Validity is filtered after the de-duplication, so the checks and the
    figures are computed in one projection from one parse per row.
    """
    c = rawmod.classify(docs)
    arr = J.member_array(J.parse(F.col("payload")), "$.matches")
    cols = [fn(arr).alias(name) for name, fn in figures.items()]
    return (c.select("fetch_id", "edition_id", "fetched_at", "landed_at", "match_count", "reason", *cols)
            .dropDuplicates(["fetch_id"])
            .where(F.col("reason").isNull())
            .drop("reason"))


def edition_progress(docs: DataFrame) -> DataFrame:
    """Every valid fetch with its matches, played matches and goals, and
    whether it is its edition's current document."""
    figures = fetch_figures(docs, {"played": played_count, "goals": goal_total})
    current = (figures.groupBy("edition_id")
               .agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("_current")))
    return (figures.join(current, "edition_id")
            .select("fetch_id", "edition_id", "fetched_at", F.col("match_count").alias("matches"),
                    F.col("played").cast("int").alias("played"), "goals",
                    (F.col("fetch_id") == F.col("_current")).alias("is_current")))
