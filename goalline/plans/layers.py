"""All relations of one build, each defined once and shared.

Catalyst does not share work between separate actions, so a build that reads
the typed matches and goals several times stores them first, instead of parsing
the documents for each mart.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalline.operators import marts, matches, staging
from goalline.session import stored
from goalline.sources import raw as rawmod


class Layers:
    """Relations built from landed fetch rows (optionally as of a moment)."""

    def __init__(self, docs: DataFrame, catalog: DataFrame | None = None, as_of=None,
                 three_points_from: int = matches.THREE_POINTS_FROM, persist: bool = True):
        self.docs = docs
        self.catalog = catalog
        self.as_of = as_of
        self.three_points_from = three_points_from
        self.persist = persist

    @classmethod
    def from_current(cls, current: DataFrame, catalog: DataFrame | None = None, **kw) -> "Layers":
        """Layers over an already selected raw layer (for example a stored table)."""
        layers = cls(docs=None, catalog=catalog, **kw)
        layers.__dict__["current"] = current
        return layers

    def _keep(self, df: DataFrame, label: str) -> DataFrame:
        return stored(df, label) if self.persist else df

    @cached_property
    def current(self) -> DataFrame:
        """Current document per edition, with ``match_count``; stored if names
        are read from it as well as matches."""
        current = rawmod.current_documents(self.docs, self.as_of)
        return current if self.catalog is None else self._keep(current, "current-documents")

    @cached_property
    def raw(self) -> DataFrame:
        return self.current.select(*rawmod.RAW_COLUMNS)

    @cached_property
    def rejected(self) -> DataFrame:
        docs = self.docs if self.as_of is None else rawmod.landed_by(self.docs, self.as_of)
        return rawmod.rejected_fetches(docs)

    @cached_property
    def staged_elements(self) -> DataFrame:
        """Typed matches with their two goal lists (parsed once, kept)."""
        current = self.current.select("edition_id", "year", "payload")
        return self._keep(staging.with_goal_lists(
            staging.stage_matches(staging.match_elements(current))), "match-elements")

    @cached_property
    def staged_matches(self) -> DataFrame:
        return self.staged_elements.select(*staging.STAGED_MATCH_COLUMNS)

    @cached_property
    def staged_goals(self) -> DataFrame:
        goals = staging.stage_goals(staging.goal_elements(self.staged_elements))
        return self._keep(goals.select(*staging.STAGED_GOAL_COLUMNS), "staged-goals")

    @cached_property
    def tournament_names(self) -> DataFrame:
        if self.catalog is None:
            raise ValueError("tournament names need the edition catalog")
        return staging.tournament_names(self.raw, self.catalog)

    @cached_property
    def results(self) -> DataFrame:
        return matches.team_match_results(self.staged_matches, self.three_points_from)

    @cached_property
    def decided(self) -> DataFrame:
        """Decided outcomes; kept because three marts and the rules read them."""
        return self._keep(matches.decide(self.staged_matches), "decided-matches")

    @cached_property
    def outcomes(self) -> DataFrame:
        return self.decided.select(*matches.OUTCOME_COLUMNS)

    @cached_property
    def standings(self) -> DataFrame:
        """Kept because the upsets join it twice and the rules read it."""
        return self._keep(marts.standings(self.results), "standings")

    @cached_property
    def top_scorers(self) -> DataFrame:
        return marts.top_scorers(self.staged_goals)

    @cached_property
    def scoring_trends(self) -> DataFrame:
        return marts.scoring_trends(self.outcomes)

    @cached_property
    def knockout_upsets(self) -> DataFrame:
        return marts.knockout_upsets(self.decided, self.standings)

    @cached_property
    def team_edition_records(self) -> DataFrame:
        return marts.team_edition_records(self.outcomes)

    @cached_property
    def team_records(self) -> DataFrame:
        return marts.total_team_records(self.team_edition_records)

    def marts(self) -> dict[str, DataFrame]:
        """The five published marts, by name."""
        return {
            "standings": self.standings,
            "top_scorers": self.top_scorers,
            "scoring_trends": self.scoring_trends,
            "knockout_upsets": self.knockout_upsets,
            "team_records": self.team_records,
        }


def edition_count(df: DataFrame, name: str) -> DataFrame:
    """Rows per edition of a relation, as ``(edition_id, name)``."""
    return df.groupBy("edition_id").agg(F.count(F.lit(1)).alias(name))
