"""Predicting knockout winners from both teams' group-stage records.

Each decided knockout match whose two teams have group rows in the same
edition becomes one example: the label is whether team 1 won, the features
are the differences between the teams' group records per match played
(points, goal difference, goals for, wins). A logistic regression (Spark ML,
trained distributed) is fitted on most editions and judged on held-out
editions, chosen by a hash of the edition id so that every match of an
edition falls on the same side. The result compares the model with the
baseline of picking the team with more group points per match.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["points", "goal_difference", "goals_for", "won"]
# Share of editions held out for judging, in percent of the hash range.
HELD_OUT_PERCENT = 20


def group_records(table: DataFrame) -> DataFrame:
    """Per edition and team: group-stage figures per match played, over all
    of the team's groups."""
    agg = table.groupBy("edition_id", "team").agg(
        F.sum("played").alias("played"), *[F.sum(c).alias(c) for c in FEATURES])
    return agg.select("edition_id", "team",
                      *[(F.col(c) / F.col("played")).alias(c) for c in FEATURES])


def knockout_examples(decided: DataFrame, table: DataFrame) -> DataFrame:
    """One row per decided knockout match with both teams' group records."""
    rec = group_records(table)
    ko = decided.where((F.col("stage") == "knockout") & F.col("winner").isNotNull()).select(
        "edition_id", "position", "team1", "team2",
        (F.col("winner_side") == 1).cast("double").alias("label"))
    r1 = rec.select("edition_id", F.col("team").alias("team1"), *[F.col(c).alias(f"{c}_1") for c in FEATURES])
    r2 = rec.select("edition_id", F.col("team").alias("team2"), *[F.col(c).alias(f"{c}_2") for c in FEATURES])
    joined = ko.join(r1, ["edition_id", "team1"]).join(r2, ["edition_id", "team2"])
    held_out = F.pmod(F.xxhash64("edition_id"), F.lit(100)) < HELD_OUT_PERCENT
    return joined.select(
        "edition_id", "position", "label",
        *[F.coalesce(F.col(f"{c}_1") - F.col(f"{c}_2"), F.lit(0.0)).alias(f"d_{c}") for c in FEATURES],
        F.when(held_out, F.lit("held_out")).otherwise(F.lit("train")).alias("split"))


def knockout_outcome_model(decided: DataFrame, table: DataFrame) -> DataFrame:
    """Accuracy and log loss of the model on training and held-out editions,
    with the points-per-match baseline, one row per split."""
    examples = knockout_examples(decided, table)
    columns = [f"d_{c}" for c in FEATURES]
    training = VectorAssembler(inputCols=columns, outputCol="features").transform(
        examples.where(F.col("split") == "train"))
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(training)
    # A plain expression, so that the result's plan holds no trained object.
    score = F.lit(float(model.intercept))
    for column, weight in zip(columns, model.coefficients.toArray().tolist(), strict=True):
        score = score + F.lit(weight) * F.col(column)
    p = 1 / (1 + F.exp(-score))
    eps = F.lit(1e-12)
    loss = -(F.col("label") * F.log(F.greatest(p, eps))
             + (1 - F.col("label")) * F.log(F.greatest(1 - p, eps)))
    baseline = F.when(F.col("d_points") >= 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return (examples.groupBy("split")
              .agg(F.count(F.lit(1)).alias("matches"),
                   F.avg(((p > 0.5) == (F.col("label") == 1)).cast("double")).alias("accuracy"),
                   F.avg(loss).alias("log_loss"),
                   F.avg((baseline == F.col("label")).cast("double")).alias("baseline_accuracy")))
