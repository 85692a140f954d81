"""Data-quality rules over the raw layer, staging tables and marts.

Rule checks return the offending rows or values, so an empty result means the
rule passes. ``quality_report`` evaluates all 27 rules with one aggregate per
relation for the row rules, plus the unique and relationship counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The not-null rules, by relation, in report order.
NOT_NULL_RULES = [
    ("raw_editions", ["edition_id", "payload"]),
    ("staged_matches", ["match_key", "team1", "team2", "stage"]),
    ("staged_goals", ["goal_key", "scorer"]),
    ("tournament_names", ["edition_id"]),
    ("standings", ["position", "team", "points"]),
    ("top_scorers", ["player", "goals"]),
    ("scoring_trends", ["edition_id", "goals_per_match"]),
    ("knockout_upsets", ["winner", "loser"]),
    ("team_records", ["team"]),
]

# The unique-key rules, in report order.
UNIQUE_RULES = [
    ("raw_editions", "edition_id"),
    ("staged_matches", "match_key"),
    ("staged_goals", "goal_key"),
    ("tournament_names", "edition_id"),
    ("scoring_trends", "edition_id"),
    ("team_records", "team"),
]

# The accepted stage values of staged matches.
ACCEPTED_STAGES = ["group", "knockout"]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Non-NULL values outside ``values``, with their row counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def not_null_violations(relations: dict[str, DataFrame]) -> DataFrame:
    """One row per not-null rule (19) with its count of NULL rows."""
    parts = []
    for relation, columns in NOT_NULL_RULES:
        counts = relations[relation].agg(
            *[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
        pairs = F.array(*[F.struct(F.lit(relation).alias("relation"), F.lit(c).alias("column"),
                                   F.col(f"c{i}").cast("long").alias("failures"))
                          for i, c in enumerate(columns)])
        parts.append(counts.select(F.inline(pairs)))
    return reduce(DataFrame.unionByName, parts)


def unique_violations(relations: dict[str, DataFrame]) -> DataFrame:
    """Every value of the unique-key rules that occurs more than once."""
    parts = [check_unique(relations[rel], col)
             .select(F.lit(rel).alias("relation"), F.lit(col).alias("column"),
                     F.col(col).cast("string").alias("value"), "occurrences")
             for rel, col in UNIQUE_RULES]
    return reduce(DataFrame.unionByName, parts)


def accepted_value_violations(staged_matches: DataFrame) -> DataFrame:
    """Stage values outside group and knockout."""
    return check_accepted_values(staged_matches, "stage", ACCEPTED_STAGES)


def orphan_goals(staged_goals: DataFrame, staged_matches: DataFrame) -> DataFrame:
    """Goals whose match key has no staged match."""
    return (check_relationships(staged_goals, "match_key", staged_matches, "match_key")
            .select("goal_key", "edition_id", "match_key"))


def _relation_rules(relation: str, df: DataFrame) -> DataFrame:
    """All row rules of one relation from a single pass over it.

    With a unique key, rows are grouped by the key once: the group sizes give
    the unique rule, and per-group NULL counts (and the stage rule) are summed
    afterwards, so the relation is read and shuffled once for all its rules.
    """
    not_null = dict(NOT_NULL_RULES).get(relation, [])
    key = dict(UNIQUE_RULES).get(relation)
    stage_rule = relation == "staged_matches"
    out = []
    if key is None:
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in not_null])
    else:
        others = [c for c in not_null if c != key]
        grouped = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"g_{c}") for c in others],
            *([F.count_if(F.col("stage").isNotNull() & ~F.col("stage").isin(ACCEPTED_STAGES))
               .alias("g_stage_bad")] if stage_rule else []))
        cols = [F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0)).alias(f"n_{key}")] \
            if key in not_null else []
        cols += [F.coalesce(F.sum(f"g_{c}"), F.lit(0)).alias(f"n_{c}") for c in others]
        cols.append(F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).alias("u"))
        if stage_rule:
            cols.append(F.coalesce(F.sum("g_stage_bad"), F.lit(0)).alias("a"))
        agg = grouped.agg(*cols)
        out.append(F.struct(F.lit(relation).alias("relation"), F.lit(key).alias("column"),
                            F.lit("unique").alias("rule"), F.col("u").cast("long").alias("failures")))
        if stage_rule:
            out.append(F.struct(F.lit(relation).alias("relation"), F.lit("stage").alias("column"),
                                F.lit("accepted_values").alias("rule"),
                                F.col("a").cast("long").alias("failures")))
    out = [F.struct(F.lit(relation).alias("relation"), F.lit(c).alias("column"),
                    F.lit("not_null").alias("rule"), F.col(f"n_{c}").cast("long").alias("failures"))
           for c in not_null] + out
    return agg.select(F.inline(F.array(*out)))


def quality_report(relations: dict[str, DataFrame]) -> DataFrame:
    """All 27 rules with their failure counts and whether each passed."""
    names = [r for r, _ in NOT_NULL_RULES]
    parts = [_relation_rules(r, relations[r]) for r in names]
    related = (orphan_goals(relations["staged_goals"], relations["staged_matches"])
               .agg(F.count(F.lit(1)).cast("long").alias("failures"))
               .select(F.lit("staged_goals").alias("relation"), F.lit("match_key").alias("column"),
                       F.lit("relationships").alias("rule"), "failures"))
    rows = reduce(DataFrame.unionByName, parts + [related])
    return rows.withColumn("passed", F.col("failures") == 0)


def duplicate_match_keys(staged_matches: DataFrame) -> DataFrame:
    """Matches sharing a match key, with the number of rows sharing it."""
    copies = (staged_matches.groupBy("match_key").agg(F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") > 1))
    return (staged_matches.join(copies, "match_key")
            .select("edition_id", "position", "match_id", "match_key", "round", "team1", "team2",
                    "copies"))


def goals_without_scorer(staged_goals: DataFrame) -> DataFrame:
    """Goal events without a scorer name."""
    return (staged_goals.where(F.col("scorer").isNull())
            .select("edition_id", "position", "side", "goal_index", "goal_key", "team",
                    "minute_raw", "is_owngoal"))


def matches_missing_teams(staged_matches: DataFrame) -> DataFrame:
    """Staged matches with a NULL team."""
    return (staged_matches.where(F.col("team1").isNull() | F.col("team2").isNull())
            .select("edition_id", "position", "match_key", "round", "team1", "team2", "played"))
