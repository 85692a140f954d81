"""Which teams of a running group stage are sure of their place, and which are out.

A team's best place is the one it gets by winning all its open matches, its worst
the one by losing them all. What remains is how few, or how many, other teams can
reach a mark at the same time. Results between them are tried match by match.
Totals that no continuation can make better than another's are dropped, so the
search stays small where trying every combination would not end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalline.operators.matches import THREE_POINTS_FROM

PLACES = 2  # that lead on to the next stage
OUT_OF_REACH = 1 << 30


def teams_at_mark(needs: list[int], matches: list[tuple[int, int]], win: int, most: bool) -> int:
    """The most, or fewest, teams that can reach a mark in the open matches.

    ``needs`` holds the points that each team still lacks, ``matches`` pairs of
    their indices. A win is worth ``win`` points, a draw one.
    """
    left = [0] * len(needs)
    for a, b in matches:
        left[a] += win
        left[b] += win

    def settle(totals: list[int]) -> tuple[int, ...]:
        return tuple(0 if n <= 0 else OUT_OF_REACH if n > left[i] else n for i, n in enumerate(totals))

    found = {settle(needs)}
    waiting = list(matches)
    while waiting:
        # Teams with few open matches first: their totals are soon settled and alike.
        a, b = waiting.pop(min(range(len(waiting)), key=lambda i: sorted((left[waiting[i][0]], left[waiting[i][1]]))))
        left[a] -= win
        left[b] -= win
        after = set()
        for totals in found:
            free = [totals[t] in (0, OUT_OF_REACH) for t in (a, b)]
            if all(free):
                results = [(0, 0)]
            elif any(free):  # the points go where they help, or do no harm
                results = [(0, win) if free[0] == most else (win, 0)]
            else:
                results = [(win, 0), (1, 1), (0, win)]
            for points in results:
                new = list(totals)
                for t, p in zip((a, b), points, strict=True):
                    new[t] -= 0 if new[t] == OUT_OF_REACH else p
                after.add(settle(new))
        found = _undominated(after, most)
    return (max if most else min)(totals.count(0) for totals in found)


def _undominated(states: set[tuple[int, ...]], most: bool) -> set[tuple[int, ...]]:
    """States than which no other is as good for every team."""
    kept: list[tuple[int, ...]] = []
    for state in sorted(states, key=sum, reverse=not most):
        if not any(all((k <= s) if most else (k >= s) for k, s in zip(other, state, strict=True)) for other in kept):
            kept.append(state)
    return set(kept)


def group_places(points: dict[str, int], matches: list[tuple[str, str]], win: int) -> dict[str, tuple[int, int]]:
    """Best and worst place of every team of a group, equal points counting against it in the worst."""
    places = {}
    for team, own in points.items():
        others = [t for t in points if t != team]
        index = {t: i for i, t in enumerate(others)}
        between = [(index[a], index[b]) for a, b in matches if team not in (a, b)]
        against = [b if a == team else a for a, b in matches if team in (a, b)]
        above = [own + win * len(against) + 1 - points[t] for t in others]
        level = [own - points[t] - win * against.count(t) for t in others]
        places[team] = (1 + teams_at_mark(above, between, win, most=False), 1 + teams_at_mark(level, between, win, most=True))
    return places


def qualification_outlook(staged: DataFrame, standings: DataFrame, three_points_from: int = THREE_POINTS_FROM) -> DataFrame:
    """Best and worst place and the outlook of each team in every group with an open match.

    An open match is an unplayed one between two known, different teams. A group's
    matches come from one document, so they fit into one row.
    """
    def places(year: int, teams: list[str], table: list, matches: list) -> list[tuple]:
        points = dict.fromkeys(teams, 0) | {r["team"]: r["points"] for r in table or []}
        pairs = [(m["team1"], m["team2"]) for m in matches]
        found = group_places(points, pairs, 2 if year < three_points_from else 3)
        return [(t, points[t], sum(t in pair for pair in pairs), *found[t]) for t in teams]

    in_group = staged.where((F.col("stage") == "group") & F.col("match_group").isNotNull())
    is_open = ~F.col("played") & (F.col("team1") != F.col("team2"))
    keys = ["edition_id", "match_group"]
    groups = (in_group.groupBy(*keys).agg(
        F.first("year").alias("year"), F.array_union(F.collect_set("team1"), F.collect_set("team2")).alias("teams"),
        F.collect_list(F.when(is_open, F.struct("team1", "team2"))).alias("open")).where(F.size("open") > 0))
    tables = (standings.where("team IS NOT NULL").groupBy(*keys)
              .agg(F.collect_list(F.struct("team", "points")).alias("table")))
    rows = F.udf(places, "array<struct<team: string, points: long, remaining: long, best_position: long, "
                         "worst_position: long>>", useArrow=True)
    outlook = (F.when(F.col("worst_position") <= PLACES, "through").when(F.col("best_position") > PLACES, "out")
               .otherwise("open"))
    return (groups.join(tables, keys, "left").select(*keys, F.inline(rows("year", "teams", "table", "open")))
            .withColumn("outlook", outlook))
