"""What the listed goals of a match tell beyond its score: coverage and comebacks.

A match's list is complete when each side lists as many goals as it scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MATCH = ["edition_id", "position"]


def goal_event_coverage(outcomes: DataFrame, goals: DataFrame) -> DataFrame:
    """Per edition: how many matches with a known score list all their goals."""
    listed = goals.groupBy(*MATCH).agg(F.count_if(F.col("side") == 1).alias("listed1"),
                                       F.count_if(F.col("side") == 2).alias("listed2"))
    known = F.col("goals1").isNotNull() & F.col("goals2").isNotNull()
    listed1, listed2 = F.coalesce("listed1", F.lit(0)), F.coalesce("listed2", F.lit(0))
    complete = known & (listed1 == F.col("goals1")) & (listed2 == F.col("goals2"))
    nothing = F.lit(0).cast("long")
    return (outcomes.select("year", "goals1", "goals2", *MATCH).join(listed, MATCH, "left")
            .groupBy("edition_id", "year")
            .agg(F.count_if(known).alias("matches"),
                 F.coalesce(F.sum(F.when(known, F.col("goals1").cast("long") + F.col("goals2"))), nothing).alias("match_goals"),
                 F.coalesce(F.sum(F.when(known, listed1 + listed2)), nothing).alias("listed_goals"),
                 F.count_if(complete).alias("complete_matches"))
            .withColumn("coverage", F.when(F.col("matches") > 0, F.col("complete_matches") / F.col("matches")))
            .withColumn("is_complete", (F.col("matches") > 0) & (F.col("matches") == F.col("complete_matches"))))


def comeback_wins(decided: DataFrame, goals: DataFrame) -> DataFrame:
    """Matches won in play after trailing, with the largest deficit and the goal that turned them.

    Only matches with a complete goal list and all minutes known can be judged.
    """
    won = decided.where(F.col("winner").isNotNull() & (F.col("decided_by") != "penalties")).select(
        "year", "round", "winner", "loser", "winner_side", "goals1", "goals2", *MATCH)
    events = won.join(goals.select("side", "goal_index", "minute", "stoppage_offset", "scorer", *MATCH), MATCH)
    when = F.struct("minute", F.coalesce("stoppage_offset", F.lit(0)).alias("extra"), "side", "goal_index")
    by_winner = F.col("side") == F.col("winner_side")
    in_time = Window.partitionBy(*MATCH).orderBy("when").rowsBetween(Window.unboundedPreceding, 0)
    running = events.withColumn("when", when).withColumn("lead", F.sum(F.when(by_winner, 1).otherwise(-1)).over(in_time))
    turned = F.when(by_winner & (F.col("lead") == 1), F.col("when"))
    first = F.col("winner_side") == 1
    return (running.groupBy(*MATCH, "year", "round", "winner", "loser", "winner_side", "goals1", "goals2")
            .agg(F.count_if(F.col("side") == 1).alias("listed1"), F.count_if(F.col("side") == 2).alias("listed2"),
                 F.count_if(F.col("minute").isNull()).alias("untimed"), F.max(-F.col("lead")).cast("int").alias("deficit"),
                 F.max_by(F.struct("minute", "scorer"), turned).alias("turning"))
            .where("listed1 = goals1 AND listed2 = goals2 AND untimed = 0 AND deficit >= 1")
            .select("edition_id", "year", "position", "round", "winner", "loser",
                    F.when(first, F.col("goals1")).otherwise(F.col("goals2")).alias("winner_goals"),
                    F.when(first, F.col("goals2")).otherwise(F.col("goals1")).alias("loser_goals"),
                    "deficit", F.col("turning.minute").alias("turning_minute"),
                    F.col("turning.scorer").alias("turning_scorer")))


def team_name_repairs(staged: DataFrame) -> DataFrame:
    """Team spellings that differ from the usual one only in case or outer white space."""
    spellings = (staged.select("edition_id", F.explode(F.array("team1", "team2")).alias("team"))
                 .where(F.col("team").isNotNull())
                 .groupBy("team", "edition_id").agg(F.count(F.lit(1)).alias("sides"))
                 .groupBy("team").agg(F.sum("sides").alias("sides"), F.count(F.lit(1)).alias("editions"))
                 .withColumn("name", F.lower(F.regexp_replace("team", r"(?U)^\s+|\s+$", ""))))
    usual = spellings.groupBy("name").agg(F.min_by("team", F.struct(-F.col("sides"), "team")).alias("preferred_team"))
    return (spellings.join(usual, "name").where(F.col("team") != F.col("preferred_team"))
            .select("team", "preferred_team", "sides", "editions"))
