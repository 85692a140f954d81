"""Report queries over the marts: the service's endpoints and the display
panels (signed numbers, whole percentages, leader flags).

Top-k reports use ``orderBy().limit(k)``, which Spark plans as a per-partition
top-k followed by a merge (``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalline.functions.numeric import whole_percent
from goalline.functions.text import signed

DEFAULT_SCORER_LIMIT = 10
DEFAULT_UPSET_LIMIT = 25
DEFAULT_RECORD_LIMIT = 50
# The qualification rule shown on group tables: in these years the top two
# of each group qualify and second place is the cut line.
CUTLINE_YEARS = (2026,)
QUALIFY_TOP = 2


def list_tournaments(names: DataFrame) -> DataFrame:
    """Every loaded edition with year and name, in year order."""
    return names.select("edition_id", "year", "name").orderBy("year", "edition_id")


def trend_series(trends: DataFrame) -> DataFrame:
    """All scoring-trend rows in year order."""
    return trends.orderBy("year", "edition_id")


def relative_scoring(trends: DataFrame) -> DataFrame:
    """Goals per match relative to the highest of any edition.

    The maximum is a one-row aggregate joined back by broadcast (its size is
    one row whatever the input).
    """
    top = trends.agg(F.max("goals_per_match").alias("_max")).withColumn("_k", F.lit(1))
    rel = F.when(F.col("_max") != 0, F.col("goals_per_match") / F.col("_max"))
    return (trends.select("edition_id", "year", "goals_per_match").withColumn("_k", F.lit(1))
            .join(F.broadcast(top), "_k")
            .select("edition_id", "year", "goals_per_match", rel.alias("relative")))


STANDINGS_REPORT_COLUMNS = ["group", "position", "team", "played", "won", "drawn", "lost",
                            "goals_for", "goals_against", "goal_difference", "points"]


def standings_for_edition(standings: DataFrame, edition_id: int) -> DataFrame:
    """One edition's group tables by group (NULLs last) and position."""
    return (standings.where(F.col("edition_id") == F.lit(edition_id))
            .withColumnRenamed("match_group", "group")
            .select(*STANDINGS_REPORT_COLUMNS)
            .orderBy(F.col("group").asc_nulls_last(), "position"))


def scorers_for_edition(scorers: DataFrame, edition_id: int,
                        limit: int = DEFAULT_SCORER_LIMIT) -> DataFrame:
    """One edition's scorers with rank up to ``limit``; none when limit <= 0."""
    return (scorers.where((F.col("edition_id") == F.lit(edition_id))
                          & (F.col("scorer_rank") <= F.lit(limit)))
            .select(F.col("scorer_rank").alias("rank"), "player", "team", "goals")
            .orderBy("rank"))


UPSET_REPORT_COLUMNS = ["edition_id", "year", "round", "match_date", "winner", "loser", "score",
                        "decided_by", "winner_group_points", "loser_group_points", "points_gap"]


def _upset_order():
    tail = ["edition_id", "round", "match_date", "winner", "loser", "score", "decided_by",
            "winner_group_points", "loser_group_points"]
    return ([F.col("points_gap").desc_nulls_last(), F.col("year").asc_nulls_last()]
            + [F.col(c).asc_nulls_last() for c in tail])


def top_upsets(upsets: DataFrame, limit: int = DEFAULT_UPSET_LIMIT) -> DataFrame:
    """The biggest upsets: gap descending, then year and every other column."""
    return upsets.orderBy(*_upset_order()).limit(max(int(limit), 0)).select(*UPSET_REPORT_COLUMNS)


def _record_order():
    return [F.col("won").desc_nulls_last(), F.col("played").desc_nulls_last(),
            F.col("team").asc_nulls_last()]


def top_team_records(records: DataFrame, limit: int = DEFAULT_RECORD_LIMIT) -> DataFrame:
    """Teams with the most wins, then most matches, then by name."""
    return records.orderBy(*_record_order()).limit(max(int(limit), 0))


def edition_summary(trends: DataFrame) -> DataFrame:
    """Headline figures per edition for display."""
    return trends.select(
        "edition_id", "year", "matches", "total_goals",
        F.when(F.col("goals_per_match").isNotNull(),
               F.format_string("%.2f", F.col("goals_per_match"))).alias("goals_per_match_text"),
        "draws", whole_percent(F.col("draw_rate")).alias("draw_pct"))


def group_tables(standings: DataFrame, cutline_years=CUTLINE_YEARS,
                 qualify_top: int = QUALIFY_TOP) -> DataFrame:
    """Group tables with signed goal difference and qualification flags."""
    in_cut_year = F.col("year").isin(list(cutline_years))
    gd_text = F.coalesce(signed(F.col("goal_difference")), F.lit("null"))
    return (standings.withColumnRenamed("match_group", "group")
            .select("edition_id", "year", "group", "position", "team", "played", "won", "drawn",
                    "lost", "goal_difference", gd_text.alias("gd_text"), "points",
                    F.coalesce(in_cut_year & (F.col("position") <= qualify_top), F.lit(False)).alias("qualified"),
                    F.coalesce(in_cut_year & (F.col("position") == qualify_top), F.lit(False)).alias("cutline"))
            .orderBy("edition_id", F.col("group").asc_nulls_last(), "position"))


def _numbered(limited: DataFrame, order, name: str) -> DataFrame:
    """Row numbers over an already limited (bounded) result."""
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def scorer_report(scorers: DataFrame, edition_id: int) -> DataFrame:
    """Top ten scorers of an edition with the leader flagged."""
    top = scorers_for_edition(scorers, edition_id, 10)
    return top.select("rank", "player", "team", "goals",
                      (F.col("rank") == 1).alias("is_leader")).orderBy("rank")


def upset_report(upsets: DataFrame, limit: int = 10) -> DataFrame:
    """The biggest upsets with the score annotated and a signed gap."""
    limited = upsets.orderBy(*_upset_order()).limit(max(int(limit), 0))
    numbered = _numbered(limited, _upset_order(), "row_no")
    suffix = (F.when(F.col("decided_by") == "penalties", F.lit(" (p)"))
               .when(F.col("decided_by") == "extra time", F.lit(" (aet)"))
               .otherwise(F.lit("")))
    return numbered.select(
        F.col("row_no").cast("int").alias("row_no"), "year", "round", "winner", "loser",
        F.concat(F.col("score"), suffix).alias("score_text"),
        F.concat(F.lit("+"), F.col("points_gap").cast("string")).alias("gap_text")).orderBy("row_no")


def record_report(records: DataFrame, limit: int = 12) -> DataFrame:
    """The winningest teams with whole-percent win rate and the leader flagged."""
    limited = records.orderBy(*_record_order()).limit(max(int(limit), 0))
    numbered = _numbered(limited, _record_order(), "_n")
    return numbered.select("team", "tournaments", "played", "won", "drawn", "lost",
                           whole_percent(F.col("win_rate")).alias("win_pct"),
                           (F.col("_n") == 1).alias("is_leader"), "_n").orderBy("_n").drop("_n")
