"""Match semantics: team-perspective rows, full-time results and decided outcomes.

Two definitions of a win coexist on purpose. Group tables use the full-time
score only (``team_match_results``); every other mart uses the decided outcome
through extra time and shoot-outs (``match_outcomes``), where a shoot-out is a
win and a loss, never a draw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Points for a win change from two to three in this year.
THREE_POINTS_FROM = 1994


def _carry(df: DataFrame) -> list[str]:
    return [c for c in ("edition_id", "year", "fetch_id") if c in df.columns]


def _sides(played: DataFrame, side_fields: list[str]) -> DataFrame:
    """Two rows per match in one scan: ``inline`` over a two-element array
    rather than a union, which would read the input twice."""
    def side(n: int, team: str, opp: str, ft_for: str, ft_against: str, gf, ga):
        return F.struct(F.lit(n).alias("side"), F.col(team).alias("team"),
                        F.col(opp).alias("opponent"), F.col(ft_for).alias("ft_for"),
                        F.col(ft_against).alias("ft_against"), gf.alias("goals_for"),
                        ga.alias("goals_against"))
    g1 = F.coalesce("score1_et", "score1_ft")
    g2 = F.coalesce("score2_et", "score2_ft")
    both = F.array(side(1, "team1", "team2", "score1_ft", "score2_ft", g1, g2),
                   side(2, "team2", "team1", "score2_ft", "score1_ft", g2, g1))
    return played.select(*_carry(played), *side_fields, F.inline(both))


def match_sides(staged: DataFrame) -> DataFrame:
    """Every played match as two team-perspective rows, with full-time and
    decided (extra time when known) goals; repeated rows are kept."""
    played = staged.where(F.col("played"))
    return _sides(played, ["position", "stage", "match_group"]).select(
        *_carry(played), "position", "side", "stage", "match_group", "team", "opponent",
        "ft_for", "ft_against", "goals_for", "goals_against")


def team_match_results(staged: DataFrame, three_points_from: int = THREE_POINTS_FROM) -> DataFrame:
    """Each side of each played match with its full-time result and points.

    A win earns two points before ``three_points_from`` and three from then
    on, a draw one, a loss none. An unknown score falls through to a draw.
    """
    played = staged.where(F.col("played"))
    sides = _sides(played, ["position", "match_key", "stage", "match_group", "match_date"])
    gf, ga = F.col("ft_for"), F.col("ft_against")
    result = F.when(gf > ga, F.lit("win")).when(gf < ga, F.lit("loss")).otherwise(F.lit("draw"))
    win_points = F.when(F.col("year") < three_points_from, F.lit(2)).otherwise(F.lit(3))
    points = F.when(gf > ga, win_points).when(gf < ga, F.lit(0)).otherwise(F.lit(1))
    return sides.select(
        *_carry(played), "position", "side", "match_key", "stage", "match_group", "match_date",
        "team", "opponent", gf.alias("goals_for"), ga.alias("goals_against"),
        result.alias("result"), points.cast("int").alias("points"))


def decide(staged: DataFrame) -> DataFrame:
    """Played matches with decided goals, winner, loser, ``winner_side`` and
    ``decided_by``. A comparison with NULL is false; an equal or half-missing
    shoot-out falls through to the goals."""
    played = staged.where(F.col("played"))
    g1 = F.coalesce("score1_et", "score1_ft")
    g2 = F.coalesce("score2_et", "score2_ft")
    p1, p2 = F.col("score1_p"), F.col("score2_p")
    shootout = p1.isNotNull() & p2.isNotNull()
    winner_side = (F.when(shootout & (p1 > p2), F.lit(1))
                    .when(shootout & (p2 > p1), F.lit(2))
                    .when(g1 > g2, F.lit(1))
                    .when(g2 > g1, F.lit(2)))
    decided_by = (F.when(p1.isNotNull(), F.lit("penalties"))
                   .when(F.col("score1_et").isNotNull(), F.lit("extra time"))
                   .otherwise(F.lit("full time")))
    return (played
            .withColumn("goals1", g1)
            .withColumn("goals2", g2)
            .withColumn("winner_side", winner_side)
            .withColumn("winner", F.when(F.col("winner_side") == 1, F.col("team1"))
                                   .when(F.col("winner_side") == 2, F.col("team2")))
            .withColumn("loser", F.when(F.col("winner").isNull(), None)
                                  .when(F.col("winner_side") == 1, F.col("team2"))
                                  .otherwise(F.col("team1")))
            .withColumn("decided_by", decided_by))


OUTCOME_COLUMNS = [
    "edition_id", "year", "position", "match_id", "match_key", "stage", "match_group", "round",
    "match_date", "team1", "team2", "goals1", "goals2", "winner", "loser", "decided_by",
]


def match_outcomes(staged: DataFrame) -> DataFrame:
    """Decided outcome per played match."""
    return decide(staged).select(*OUTCOME_COLUMNS)
