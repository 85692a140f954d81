"""Elo ratings replayed over every decided match in date order.

An Elo replay is a fold: each match's update depends on every earlier match of both
teams. Matches of teams that no chain of matches connects do not depend on each
other, though, so the job cuts the replay in two ways:

* rated matches are numbered in replay order by a distributed sort and fall into
  windows of at most ``window_size`` consecutive matches;
* within a window, each set of connected teams is replayed as a group of its own,
  many groups at once, starting from the ratings that the window before has left.

Ratings pass between windows as a stored table, never through the driver, which only
counts the windows. Each group returns one row per team and edition, from which both
the current ratings and their history follow.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalline.operators.ranking import global_row_number
from goalline.session import stored

START_RATING = 1500.0
K_FACTOR = 20.0
DEFAULT_WINDOW = 500_000

STATE_SCHEMA = "team string, rating double"
HISTORY_SCHEMA = ("team string, edition_id long, year int, seq long, rating double, rated_matches long, "
                  "last_match_date date")


def rated_matches(outcomes: DataFrame) -> DataFrame:
    """Matches that move ratings, with the result ``s`` for team 1."""
    ok = (F.col("match_date").isNotNull() & F.col("team1").isNotNull() & F.col("team2").isNotNull()
          & (F.col("team1") != F.col("team2")) & F.col("goals1").isNotNull()
          & F.col("goals2").isNotNull())
    s = (F.when(F.col("winner") == F.col("team1"), F.lit(1.0))
          .when(F.col("winner") == F.col("team2"), F.lit(0.0)).otherwise(F.lit(0.5)))
    return outcomes.where(ok).select("match_date", "edition_id", "year", "position", "team1", "team2",
                                     s.alias("s"))


def connected_teams(matches: DataFrame) -> DataFrame:
    """``(window, team, group)``: teams of a window that a chain of its matches connects share a group.

    The group is the smallest team name in it. Every round takes the smallest name
    known to a team's opponents, then the one known to that name's own team.
    """
    def pair(a: str, b: str):
        return F.struct(F.col(a).alias("team"), F.col(b).alias("other"))

    pairs = stored(matches.select("window", F.inline(F.array(pair("team1", "team2"), pair("team2", "team1")))).distinct(),
                   "team-pairs")
    groups = stored(pairs.groupBy("window", "team").agg(F.min(F.least("team", "other")).alias("group")), "team-groups")
    before = None
    while (now := groups.agg(F.bit_xor(F.xxhash64("window", "team", "group"))).first()[0]) != before:
        before = now
        met = pairs.join(groups.withColumnRenamed("team", "other"), ["window", "other"]).select("window", "team", "group")
        nearest = met.unionByName(groups).groupBy("window", "team").agg(F.min("group").alias("group"))
        of_name = groups.select("window", F.col("team").alias("group"), F.col("group").alias("next"))
        groups = stored(nearest.join(of_name, ["window", "group"])
                        .select("window", "team", F.least("group", "next").alias("group")), "team-groups")
    return groups


def _replay(k: float, start: float):
    def run(matches: pd.DataFrame, ratings: pd.DataFrame) -> pd.DataFrame:
        rating = dict(zip(ratings["team"], ratings["rating"], strict=True))
        rows: dict[tuple, tuple] = {}
        columns = ["seq", "edition_id", "year", "match_date", "team1", "team2", "s"]
        for seq, edition, year, day, t1, t2, s in matches.sort_values("seq")[columns].itertuples(index=False):
            r1, r2 = rating.get(t1, start), rating.get(t2, start)
            delta = k * (s - 1.0 / (1.0 + 10.0 ** ((r2 - r1) / 400.0)))
            rating[t1], rating[t2] = r1 + delta, r2 - delta
            for t in (t1, t2):
                played = rows[t, edition][3] + 1 if (t, edition) in rows else 1
                rows[t, edition] = (year, seq, rating[t], played, day)
        return pd.DataFrame([(*key, *row) for key, row in rows.items()],
                            columns=["team", "edition_id", "year", "seq", "rating", "rated_matches", "last_match_date"])
    return run


def replay(outcomes: DataFrame, k: float = K_FACTOR, start: float = START_RATING,
           window_size: int = DEFAULT_WINDOW) -> DataFrame:
    """One row per team, edition and window: the team's last rated match there (``seq``
    in replay order) with the rating after it, and the number of its rated matches."""
    spark = outcomes.sparkSession
    order = [F.col("match_date"), F.col("edition_id"), F.col("position")]
    numbered = global_row_number(rated_matches(outcomes), order, "seq")
    matches = stored(numbered.withColumn("window", ((F.col("seq") - 1) / F.lit(window_size)).cast("long")), "rated-matches")
    groups = connected_teams(matches)
    grouped = matches.join(groups.withColumnRenamed("team", "team1"), ["window", "team1"])
    windows = matches.agg(F.max("window").alias("last")).first()["last"]
    state, history = spark.createDataFrame([], STATE_SCHEMA), spark.createDataFrame([], HISTORY_SCHEMA)
    for w in range(0 if windows is None else windows + 1):
        here = F.col("window") == w
        # The alias tells this side's groups from those of the matches.
        current = groups.where(here).join(state, "team").select(F.col("group").alias("group"), "team", "rating")
        rows = stored(grouped.where(here).groupBy("group").cogroup(current.groupBy("group"))
                      .applyInPandas(_replay(k, start), HISTORY_SCHEMA), "rating-history")
        history = history.unionByName(rows)
        if w < windows:
            latest = rows.groupBy("team").agg(F.max_by("rating", "seq").alias("rating"))
            state = stored(state.join(latest, "team", "left_anti").unionByName(latest), "ratings")
    return history


def elo_ratings(outcomes: DataFrame, **options) -> DataFrame:
    """One row per rated team: rating after its last match, rated matches and
    the date of that match. The mean rating stays the start value. ``options``
    are those of ``replay``."""
    return replay(outcomes, **options).groupBy("team").agg(
        F.max_by("rating", "seq").alias("rating"), F.sum("rated_matches").alias("rated_matches"),
        F.max_by("last_match_date", "seq").alias("last_match_date"))


def rating_history(outcomes: DataFrame, **options) -> DataFrame:
    """Each team's rating after its last rated match of every edition that it played.

    Editions overlap in time, so a rating also reflects earlier matches in others.
    """
    return replay(outcomes, **options).groupBy("team", "edition_id", "year").agg(
        F.max_by("rating", "seq").alias("rating"), F.sum("rated_matches").alias("rated_matches"),
        F.max_by("last_match_date", "seq").alias("last_match_date"))
