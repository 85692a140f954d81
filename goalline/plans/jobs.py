"""One function per named query: ``fn(spark, root) -> DataFrame``.

``root`` is the folder holding the landing tables (``edition_docs``,
``edition_catalog``, ``report_requests`` as Parquet). Each function builds
the relations it needs from the landed rows; parameters take the defaults
the service uses and can be passed by keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.operators import (documents, goal_lists, histories, marts, matches, qualification, quality,
                                 ranking, ratings, reports, sketches, staging)
from goalline.plans import competitions, refresh, service
from goalline.plans.layers import Layers
from goalline.session import fresh_dir
from goalline.sources import raw as rawmod
from goalline.sources import sinks, store, tables

# The live edition used as the default report subject.
LIVE_EDITION = 4000000001


def layers(spark: SparkSession, root: str, as_of=None, with_catalog: bool = True,
           persist: bool = False) -> Layers:
    """The relations of one build over the landing tables under ``root``.

    Without ``persist`` filters reach the scan; jobs that read the same relation
    many times store it first.
    """
    catalog = tables.read_edition_catalog(spark, root) if with_catalog else None
    return Layers(tables.read_edition_docs(spark, root), catalog, as_of=as_of,
                  persist=persist)


def _docs(spark, root):
    return tables.read_edition_docs(spark, root)


# ---- raw layer -------------------------------------------------------------

def rejected_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Every fetch that cannot be loaded, with the reason."""
    return rawmod.rejected_fetches(_docs(spark, root))


def unavailable_editions(spark: SparkSession, root: str) -> DataFrame:
    """Catalogued editions without any valid fetch."""
    return rawmod.unavailable_editions(_docs(spark, root), tables.read_edition_catalog(spark, root))


def read_edition_docs(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct fetch with the shape of its payload."""
    return rawmod.describe_fetches(_docs(spark, root))


def raw_editions_as_of(spark: SparkSession, root: str,
                       as_of: str = "2026-06-20T00:00:00Z") -> DataFrame:
    """The raw layer from the rows landed by ``as_of``."""
    return rawmod.raw_editions(_docs(spark, root), as_of)


def changed_editions_since(spark: SparkSession, root: str,
                           since: str = "2026-06-01T00:00:00Z") -> DataFrame:
    """Editions whose current fetch changed since ``since``."""
    return rawmod.changed_editions(_docs(spark, root), since)


def duplicate_fetch_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fetch ids delivered more than once."""
    return rawmod.duplicate_fetch_rows(_docs(spark, root))


def edition_fetch_history(spark: SparkSession, root: str) -> DataFrame:
    """Per edition: fetch counts, first and last fetch, current fetch, overtaken fetches."""
    return rawmod.edition_fetch_history(_docs(spark, root))


# ---- staging ---------------------------------------------------------------

def _raw(spark, root):
    return rawmod.raw_editions(_docs(spark, root))


def tournament_names(spark: SparkSession, root: str) -> DataFrame:
    """Edition names, falling back to the catalog's competition and the year."""
    return staging.tournament_names(_raw(spark, root), tables.read_edition_catalog(spark, root))


def explode_matches(spark: SparkSession, root: str) -> DataFrame:
    """Match elements with position, match id and match key."""
    return staging.explode_matches(_raw(spark, root))


def staged_matches(spark: SparkSession, root: str) -> DataFrame:
    """The typed match table."""
    return staging.staged_matches(_raw(spark, root))


def explode_goals(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed goal event with its side and team."""
    return staging.explode_goals(_raw(spark, root))


def goal_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Each goal's raw minute text, minute and stoppage offset."""
    return staging.goal_minutes(_raw(spark, root))


def staged_goals(spark: SparkSession, root: str) -> DataFrame:
    """The goal fact table."""
    return staging.staged_goals(_raw(spark, root))


# ---- match semantics ---------------------------------------------------------

def match_sides(spark: SparkSession, root: str) -> DataFrame:
    """Two team-perspective rows per played match."""
    return matches.match_sides(staging.staged_matches(_raw(spark, root)))


def team_match_results(spark: SparkSession, root: str) -> DataFrame:
    """Full-time result and era points per side of each played match."""
    return layers(spark, root, with_catalog=False).results


def match_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Decided outcome per played match, through extra time and shoot-outs."""
    return layers(spark, root, with_catalog=False).outcomes


# ---- marts -------------------------------------------------------------------

def standings(spark: SparkSession, root: str) -> DataFrame:
    """Group tables per edition and group, with positions."""
    return layers(spark, root, with_catalog=False).standings


def top_scorers(spark: SparkSession, root: str) -> DataFrame:
    """Scorer leaderboard per edition, own goals excluded."""
    return layers(spark, root, with_catalog=False).top_scorers


def scoring_trends(spark: SparkSession, root: str) -> DataFrame:
    """Scoring profile per edition from match scores."""
    return layers(spark, root, with_catalog=False).scoring_trends


def knockout_upsets(spark: SparkSession, root: str) -> DataFrame:
    """Knockout wins by the team with the worse group record."""
    return layers(spark, root, with_catalog=False).knockout_upsets


def team_records(spark: SparkSession, root: str) -> DataFrame:
    """All-time record per team."""
    return layers(spark, root, with_catalog=False).team_records


def team_edition_records(spark: SparkSession, root: str) -> DataFrame:
    """Decided results per team and edition."""
    return layers(spark, root, with_catalog=False).team_edition_records


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """All-time record between each pair of teams that met."""
    return marts.head_to_head(layers(spark, root, with_catalog=False).outcomes)


def all_time_scorers(spark: SparkSession, root: str) -> DataFrame:
    """Scorer totals over all editions, ranked overall."""
    totals = marts.all_time_scorers(layers(spark, root, with_catalog=False).top_scorers)
    order = [F.col("goals").desc(), F.col("player").asc_nulls_last(), F.col("team").asc_nulls_last()]
    return ranking.global_row_number(totals, order, "overall_rank").select(
        "player", "team", "editions", "goals", "overall_rank")


# ---- histories and goal lists --------------------------------------------------

def qualification_outlook(spark: SparkSession, root: str, as_of: str = "2026-06-20T00:00:00Z") -> DataFrame:
    """Which teams of running groups were sure of a place, out of reach of it, or still open at ``as_of``."""
    lay = layers(spark, root, as_of=as_of, with_catalog=False, persist=True)
    return qualification.qualification_outlook(lay.staged_matches, lay.standings)


def match_versions(spark: SparkSession, root: str) -> DataFrame:
    """What successive documents said about every match, and from when to when."""
    return histories.match_versions(_docs(spark, root))


def edition_points_race(spark: SparkSession, root: str) -> DataFrame:
    """Group points and positions in every valid fetch of an edition."""
    return histories.edition_points_race(_docs(spark, root))


def daily_run_log(spark: SparkSession, root: str) -> DataFrame:
    """What each daily run held, added, replaced and rejected."""
    return histories.daily_run_log(_docs(spark, root))


def goal_event_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How far the listed goals of each edition account for its scores."""
    lay = layers(spark, root, with_catalog=False)
    return goal_lists.goal_event_coverage(lay.outcomes, lay.staged_goals)


def comeback_wins(spark: SparkSession, root: str) -> DataFrame:
    """Matches won after trailing, with the goal that turned them."""
    lay = layers(spark, root, with_catalog=False)
    return goal_lists.comeback_wins(lay.decided, lay.staged_goals)


def team_name_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Spellings that split a team's record, with the one to use instead."""
    return goal_lists.team_name_repairs(layers(spark, root, with_catalog=False).staged_matches)


# ---- reports -----------------------------------------------------------------

def list_tournaments(spark: SparkSession, root: str) -> DataFrame:
    """Loaded editions with year and name, in year order."""
    return reports.list_tournaments(layers(spark, root).tournament_names)


def trend_series(spark: SparkSession, root: str) -> DataFrame:
    """The scoring-trend series in year order."""
    return reports.trend_series(layers(spark, root, with_catalog=False).scoring_trends)


def relative_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Goals per match relative to the highest of any edition."""
    return reports.relative_scoring(layers(spark, root, with_catalog=False).scoring_trends)


def standings_for_edition(spark: SparkSession, root: str, edition_id: int = LIVE_EDITION) -> DataFrame:
    """One edition's group tables, as the standings endpoint returns them."""
    return reports.standings_for_edition(layers(spark, root, with_catalog=False).standings, edition_id)


def scorers_for_edition(spark: SparkSession, root: str, edition_id: int = LIVE_EDITION,
                        limit: int = reports.DEFAULT_SCORER_LIMIT) -> DataFrame:
    """One edition's scorers up to a rank limit."""
    return reports.scorers_for_edition(layers(spark, root, with_catalog=False).top_scorers,
                                       edition_id, limit)


def top_upsets(spark: SparkSession, root: str, limit: int = reports.DEFAULT_UPSET_LIMIT) -> DataFrame:
    """The biggest upsets across all editions."""
    return reports.top_upsets(layers(spark, root, with_catalog=False).knockout_upsets, limit)


def top_team_records(spark: SparkSession, root: str,
                     limit: int = reports.DEFAULT_RECORD_LIMIT) -> DataFrame:
    """Teams with the most wins."""
    return reports.top_team_records(layers(spark, root, with_catalog=False).team_records, limit)


def edition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures per edition for display."""
    return reports.edition_summary(layers(spark, root, with_catalog=False).scoring_trends)


def group_tables(spark: SparkSession, root: str) -> DataFrame:
    """Group tables for display, with signed differences and qualification flags."""
    return reports.group_tables(layers(spark, root, with_catalog=False).standings)


def scorer_report(spark: SparkSession, root: str, edition_id: int = LIVE_EDITION) -> DataFrame:
    """The top ten scorers of an edition with the leader flagged."""
    return reports.scorer_report(layers(spark, root, with_catalog=False).top_scorers, edition_id)


def upset_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten biggest upsets with annotated scores and signed gaps."""
    return reports.upset_report(layers(spark, root, with_catalog=False).knockout_upsets)


def record_report(spark: SparkSession, root: str) -> DataFrame:
    """The twelve winningest teams with whole-percent win rates."""
    return reports.record_report(layers(spark, root, with_catalog=False).team_records)


# ---- quality -----------------------------------------------------------------

def quality_relations(lay: Layers) -> dict[str, DataFrame]:
    """The relations the data rules read, by rule relation name."""
    return {
        "raw_editions": lay.raw,
        "staged_matches": lay.staged_matches,
        "staged_goals": lay.staged_goals,
        "tournament_names": lay.tournament_names,
        "standings": lay.standings,
        "top_scorers": lay.top_scorers,
        "scoring_trends": lay.scoring_trends,
        "knockout_upsets": lay.knockout_upsets,
        "team_records": lay.team_records,
    }


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """The nineteen not-null rules with their NULL counts."""
    return quality.not_null_violations(quality_relations(layers(spark, root, persist=True)))


def unique_violations(spark: SparkSession, root: str) -> DataFrame:
    """Values of the six unique-key rules that occur more than once."""
    return quality.unique_violations(quality_relations(layers(spark, root, persist=True)))


def accepted_value_violations(spark: SparkSession, root: str) -> DataFrame:
    """Stage values outside group and knockout."""
    return quality.accepted_value_violations(layers(spark, root, with_catalog=False).staged_matches)


def orphan_goals(spark: SparkSession, root: str) -> DataFrame:
    """Goals whose match key has no staged match."""
    lay = layers(spark, root, with_catalog=False)
    return quality.orphan_goals(lay.staged_goals, lay.staged_matches)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All 27 data rules with pass or fail."""
    return quality.quality_report(quality_relations(layers(spark, root, persist=True)))


def duplicate_match_keys(spark: SparkSession, root: str) -> DataFrame:
    """Matches sharing a match key."""
    return quality.duplicate_match_keys(layers(spark, root, with_catalog=False).staged_matches)


def goals_without_scorer(spark: SparkSession, root: str) -> DataFrame:
    """Goal events without a scorer name."""
    return quality.goals_without_scorer(layers(spark, root, with_catalog=False).staged_goals)


def matches_missing_teams(spark: SparkSession, root: str) -> DataFrame:
    """Staged matches with a missing team."""
    return quality.matches_missing_teams(layers(spark, root, with_catalog=False).staged_matches)


# ---- loading, refresh and publishing -------------------------------------------

def load_raw_editions(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """Load all landed rows into an edition store under ``work_root`` (a fresh
    folder by default) and return its raw layer."""
    loaded = store.load_editions(spark, _docs(spark, root), work_root or fresh_dir(spark, "load"))
    return loaded.raw().select(*rawmod.RAW_COLUMNS)


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Editions and matches the raw layer holds, and rejected fetches."""
    return rawmod.count_fetches(rawmod.reduced_fetches(_docs(spark, root)))


def rebuild_marts(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """Rebuild the marts from a raw layer loaded from ``root``."""
    work_root = work_root or fresh_dir(spark, "rebuild")
    loaded = store.load_editions(spark, _docs(spark, root), f"{work_root}/editions")
    return refresh.rebuild_marts(spark, loaded.raw(), tables.read_edition_catalog(spark, root),
                                 f"{work_root}/marts")


def publish_marts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the five marts to ``target`` (a fresh folder by default)."""
    target = target or fresh_dir(spark, "published")
    return refresh.publish_marts(spark, layers(spark, root, with_catalog=False, persist=True).marts(), target)


def daily_refresh(spark: SparkSession, root: str, work_root: str | None = None,
                  target: str | None = None) -> DataFrame:
    """The scheduled run; ``published`` is false unless every rule passes and
    a target is given."""
    work_root = work_root or fresh_dir(spark, "refresh")
    return refresh.daily_refresh(spark, root, work_root, target).marts


def strict_competition_refresh(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """A strict refresh of every listed competition: what each loaded, or which edition stopped it."""
    work_root = work_root or fresh_dir(spark, "strict")
    loaded = store.load_editions(spark, _docs(spark, root), f"{work_root}/editions")
    return competitions.strict_refresh(spark, loaded, tables.read_edition_catalog(spark, root),
                                       f"{work_root}/competitions").report


# ---- the report service ------------------------------------------------------------

def serve_report_requests(spark: SparkSession, root: str) -> DataFrame:
    """Status and result size of every logged non-export request."""
    return service.serve_report_requests(tables.read_report_requests(spark, root),
                                         layers(spark, root, persist=True))


def export_reports(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every export request with its record count; the files go to ``out_root``."""
    out_root = out_root or fresh_dir(spark, "exports")
    return service.export_reports(tables.read_report_requests(spark, root),
                                  layers(spark, root, with_catalog=False), out_root)


def answer_requests_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Edition requests answered from the document current at their time."""
    return service.answer_requests_as_of(tables.read_report_requests(spark, root), _docs(spark, root))


def report_cache_savings(spark: SparkSession, root: str) -> DataFrame:
    """How many edition reports a cache could have answered, by endpoint and edition."""
    return service.report_cache_savings(tables.read_report_requests(spark, root), _docs(spark, root))


def edition_progress(spark: SparkSession, root: str) -> DataFrame:
    """Matches, played matches and goals of every valid fetch."""
    return documents.edition_progress(_docs(spark, root))


def export_csv(spark: SparkSession, root: str, edition_id: int = LIVE_EDITION,
               which: str = "standings", path: str | None = None) -> DataFrame:
    """One edition's standings or scorers as CSV lines, also written as one file."""
    lay = layers(spark, root, with_catalog=False)
    records = service.export_records(lay, edition_id, which)
    order = [F.col("rank")] if which == "scorers" else [F.col("group").asc_nulls_last(), F.col("position")]
    lines = service.export_csv_lines(records, order)
    sinks.write_single_file(lines, path or fresh_dir(spark, "export-csv"))
    return lines.orderBy("line_no")


def export_json(spark: SparkSession, root: str, edition_id: int = LIVE_EDITION,
                which: str = "standings", path: str | None = None) -> DataFrame:
    """One edition's standings or scorers as JSON records, also written as one
    file holding a two-space indented JSON array."""
    lay = layers(spark, root, with_catalog=False)
    records = service.export_records(lay, edition_id, which)
    order = [F.col("rank")] if which == "scorers" else [F.col("group").asc_nulls_last(), F.col("position")]
    sinks.write_single_file(service.json_file_lines(records, order),
                            path or fresh_dir(spark, "export-json"))
    return service.export_json_records(records, order).orderBy("record_no")


# ---- approximate aggregates ------------------------------------------------------

def approx_team_tournaments(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of editions each team played (HyperLogLog)."""
    return sketches.approx_team_tournaments(layers(spark, root, with_catalog=False).outcomes)


def approx_distinct_scorers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct scorers per edition (HyperLogLog)."""
    return sketches.approx_distinct_scorers(layers(spark, root, with_catalog=False).staged_goals)


def goal_minute_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles and quartiles of goal minutes."""
    return sketches.goal_minute_quantiles(layers(spark, root, with_catalog=False).staged_goals)


# ---- ratings and models ------------------------------------------------------------

def team_elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Elo ratings from replaying every decided match in date order."""
    return ratings.elo_ratings(layers(spark, root, with_catalog=False).outcomes)


def team_rating_history(spark: SparkSession, root: str) -> DataFrame:
    """Elo rating of each team after each edition it played."""
    return ratings.rating_history(layers(spark, root, with_catalog=False).outcomes)


def knockout_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    """Knockout winner model on group records, judged on held-out editions."""
    from goalline.operators import model
    lay = layers(spark, root, with_catalog=False)
    return model.knockout_outcome_model(lay.decided, lay.standings)
