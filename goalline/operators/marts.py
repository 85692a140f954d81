"""The marts: group tables, scorer leaderboards, scoring trends, knockout
upsets and all-time team records.

Every aggregate is a ``groupBy`` (partial aggregation before the shuffle, so a
hot key is reduced map-side); ranks are ``row_number`` windows over the
already aggregated rows, partitioned by edition, so no window ever sees more
than one edition's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalline.functions.numeric import ratio, round_half_away


def _sum_or_null(c: str):
    """Sum ignoring NULLs, NULL when all are NULL, as a long."""
    return F.sum(F.col(c).cast("long"))


def standings(results: DataFrame, per: tuple[str, ...] = ("edition_id", "year")) -> DataFrame:
    """Group-stage table per edition, group and team with positions.

    ``per`` names the columns that tell tables apart, the first one being enough.
    Positions order by points, goal difference and goals for (descending,
    NULLs last), then team by code point; no head-to-head rule.
    """
    grouped = (results.where(F.col("stage") == "group")
               .groupBy(*per, "match_group", "team")
               .agg(F.count(F.lit(1)).alias("played"),
                    F.count_if(F.col("result") == "win").alias("won"),
                    F.count_if(F.col("result") == "draw").alias("drawn"),
                    F.count_if(F.col("result") == "loss").alias("lost"),
                    _sum_or_null("goals_for").alias("goals_for"),
                    _sum_or_null("goals_against").alias("goals_against"),
                    _sum_or_null("points").alias("points"))
               .withColumn("goal_difference", F.col("goals_for") - F.col("goals_against")))
    order = Window.partitionBy(per[0], "match_group").orderBy(
        F.col("points").desc_nulls_last(), F.col("goal_difference").desc_nulls_last(),
        F.col("goals_for").desc_nulls_last(), F.col("team").asc_nulls_last())
    return grouped.select(
        *per, "match_group", "team", "played", "won", "drawn", "lost",
        "goals_for", "goals_against", "goal_difference", "points",
        F.row_number().over(order).cast("long").alias("position"))


def top_scorers(goals: DataFrame) -> DataFrame:
    """Goals per edition, player and team (own goals excluded), ranked
    without ties: goals descending, then player, then team."""
    counted = (goals.where(~F.col("is_owngoal"))
               .groupBy("edition_id", "year", F.col("scorer").alias("player"), "team")
               .agg(F.count(F.lit(1)).alias("goals")))
    order = Window.partitionBy("edition_id").orderBy(
        F.col("goals").desc(), F.col("player").asc_nulls_last(), F.col("team").asc_nulls_last())
    return counted.select("edition_id", "year", "player", "team", "goals",
                          F.row_number().over(order).cast("long").alias("scorer_rank"))


def scoring_trends(outcomes: DataFrame) -> DataFrame:
    """Per edition: matches, goals, mean goals, draws and how matches were decided.

    Reads scores, not goal events. A match with an unknown score counts as a
    match and a draw but stays out of the mean.
    """
    total = F.col("goals1") + F.col("goals2")
    agg = (outcomes.groupBy("edition_id", "year")
           .agg(F.count(F.lit(1)).alias("matches"),
                F.sum(total.cast("long")).alias("total_goals"),
                F.avg(total).alias("_mean"),
                F.count_if(F.col("winner").isNull()).alias("draws"),
                F.count_if(F.col("decided_by") == "extra time").alias("decided_in_extra_time"),
                F.count_if(F.col("decided_by") == "penalties").alias("decided_on_penalties")))
    return agg.select(
        "edition_id", "year", "matches", "total_goals",
        round_half_away(F.col("_mean"), 2).alias("goals_per_match"),
        "draws",
        round_half_away(ratio(F.col("draws"), F.col("matches")), 3).alias("draw_rate"),
        "decided_in_extra_time", "decided_on_penalties")


UPSET_COLUMNS = [
    "edition_id", "year", "position", "match_key", "round", "match_date", "winner", "loser",
    "score", "decided_by", "winner_group", "loser_group", "winner_group_points",
    "loser_group_points", "winner_group_gd", "loser_group_gd", "points_gap",
]


def knockout_upsets(decided: DataFrame, table: DataFrame) -> DataFrame:
    """Decided knockout matches whose loser had the better group record.

    ``decided`` is the output of ``matches.decide``. Each side joins every
    group row of its team in the edition, so a team in two group phases
    multiplies the match's rows, and a team without a group row drops the
    match. Joins are equi-joins on (edition, team); the adaptive planner
    broadcasts the group table only when its measured size allows.
    """
    ko = (decided.where((F.col("stage") == "knockout") & F.col("winner").isNotNull())
          .select("edition_id", "year", "position", "match_key", "round", "match_date",
                  "winner", "loser", "decided_by",
                  F.when(F.col("winner_side") == 1, F.col("goals1")).otherwise(F.col("goals2")).alias("wg"),
                  F.when(F.col("winner_side") == 1, F.col("goals2")).otherwise(F.col("goals1")).alias("lg")))
    slim = table.select("edition_id", "team", "match_group", "points", "goal_difference")
    w = slim.select("edition_id", F.col("team").alias("winner"),
                    F.col("match_group").alias("winner_group"),
                    F.col("points").alias("winner_group_points"),
                    F.col("goal_difference").alias("winner_group_gd"))
    lo = slim.select("edition_id", F.col("team").alias("loser"),
                     F.col("match_group").alias("loser_group"),
                     F.col("points").alias("loser_group_points"),
                     F.col("goal_difference").alias("loser_group_gd"))
    joined = ko.join(w, ["edition_id", "winner"]).join(lo, ["edition_id", "loser"])
    lp, wp = F.col("loser_group_points"), F.col("winner_group_points")
    upset = F.coalesce(lp > wp, F.lit(False)) | (
        F.coalesce(lp == wp, F.lit(False))
        & F.coalesce(F.col("loser_group_gd") > F.col("winner_group_gd"), F.lit(False)))
    return (joined.where(upset)
            .withColumn("score", F.concat(F.col("wg").cast("string"), F.lit("-"),
                                          F.col("lg").cast("string")))
            .withColumn("points_gap", lp - wp)
            .select(*UPSET_COLUMNS))


def outcome_sides(outcomes: DataFrame) -> DataFrame:
    """Each decided match as two rows (team, decided goals for and against,
    winner), built in one scan with ``inline``."""
    def side(team: str, gf: str, ga: str):
        return F.struct(F.col(team).alias("team"), F.col(gf).alias("goals_for"),
                        F.col(ga).alias("goals_against"))
    both = F.array(side("team1", "goals1", "goals2"), side("team2", "goals2", "goals1"))
    return outcomes.select("edition_id", "year", "winner", F.inline(both))


def team_edition_records(outcomes: DataFrame) -> DataFrame:
    """Per team and edition: decided results and goals over all stages.

    Comparisons follow SQL: a NULL team neither wins nor loses a decided match.
    """
    sides = outcome_sides(outcomes)
    winner, team = F.col("winner"), F.col("team")
    return (sides.groupBy("team", "edition_id", "year")
            .agg(F.count(F.lit(1)).alias("played"),
                 F.count_if(F.coalesce(winner == team, F.lit(False))).alias("won"),
                 F.count_if(winner.isNull()).alias("drawn"),
                 F.count_if(F.coalesce(winner != team, F.lit(False))).alias("lost"),
                 _sum_or_null("goals_for").alias("goals_for"),
                 _sum_or_null("goals_against").alias("goals_against")))


def team_records(outcomes: DataFrame) -> DataFrame:
    """All-time record per team text over every edition and stage.

    Built on the per-edition records, so the distinct count of editions is a
    plain count and the second aggregate runs over one row per team and
    edition instead of one per match side.
    """
    return total_team_records(team_edition_records(outcomes))


def total_team_records(per_edition: DataFrame, *per: str) -> DataFrame:
    """Records per edition added up for each team, apart for each value of ``per``."""
    agg = (per_edition.groupBy(*per, "team")
           .agg(F.count(F.lit(1)).alias("tournaments"),
                F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                F.sum("played").alias("played"), F.sum("won").alias("won"),
                F.sum("drawn").alias("drawn"), F.sum("lost").alias("lost"),
                F.sum("goals_for").alias("goals_for"),
                F.sum("goals_against").alias("goals_against")))
    return agg.withColumn("win_rate", round_half_away(ratio(F.col("won"), F.col("played")), 3))


def all_time_scorers(scorers: DataFrame) -> DataFrame:
    """Totals per player and team over all editions, unranked."""
    return (scorers.groupBy("player", "team")
            .agg(F.count(F.lit(1)).alias("editions"), F.sum("goals").alias("goals")))


def head_to_head(outcomes: DataFrame) -> DataFrame:
    """All-time record between each pair of teams that met, over every
    edition and stage, from the decided outcomes.

    A pair is keyed by its two names in code-point order (``team_a`` <
    ``team_b``), so only pairs that actually played appear; matches with a
    missing team or a team playing itself are left out. A shoot-out counts
    as a win and a loss; goals include extra time. First and last go by year.
    """
    t1, t2 = F.col("team1"), F.col("team2")
    first = t1 < t2
    a, b = F.when(first, t1).otherwise(t2), F.when(first, t2).otherwise(t1)
    ga = F.when(first, F.col("goals1")).otherwise(F.col("goals2"))
    gb = F.when(first, F.col("goals2")).otherwise(F.col("goals1"))
    met = outcomes.where(t1.isNotNull() & t2.isNotNull() & (t1 != t2)).select(
        a.alias("team_a"), b.alias("team_b"), "winner", "edition_id", "year",
        ga.alias("goals_a"), gb.alias("goals_b"))
    return (met.groupBy("team_a", "team_b")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count_if(F.col("winner") == F.col("team_a")).alias("wins_a"),
                 F.count_if(F.col("winner") == F.col("team_b")).alias("wins_b"),
                 F.count_if(F.col("winner").isNull()).alias("draws"),
                 F.sum(F.col("goals_a").cast("long")).alias("goals_a"),
                 F.sum(F.col("goals_b").cast("long")).alias("goals_b"),
                 F.min(F.struct("year", "edition_id"))["edition_id"].alias("first_edition_id"),
                 F.max(F.struct("year", "edition_id"))["edition_id"].alias("last_edition_id")))
