"""A strict refresh for each competition.

Each competition loads its listed editions in order of year. The first one that is
unavailable stops it: its marts stay as an earlier run left them, while all other
competitions go on. Spark refreshes all of them side by side, and the marts name the
competition that each row belongs to.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goalline.operators import marts
from goalline.plans.layers import Layers
from goalline.session import stored
from goalline.sources import raw as rawmod
from goalline.sources.store import BatchTables, EditionStore

log = logging.getLogger(__name__)

EDITION_MARTS = ["standings", "top_scorers", "scoring_trends", "knockout_upsets"]
STOPPED = "competition_code string, edition_id long, reason string"


class StoppedCompetitions(RuntimeError):
    """Raised at the end of a run in which a listed edition was unavailable."""


class CompetitionMarts(BatchTables):
    """The five marts of each competition, from the last run that it completed."""

    key = "competition_code"

    def mart(self, name: str) -> DataFrame:
        schema = self.spark.read.parquet(f"{self.root}/{name}").drop("batch_id").schema
        return self.current(name, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema))

    def stopped(self, run: int) -> DataFrame:
        """The competitions that a run had to stop, each with the edition and the reason."""
        return self.read("stopped", STOPPED).where(F.col("batch_id") == run).drop("batch_id")


@dataclass
class StrictRefresh:
    report: DataFrame  # one row per competition
    marts: CompetitionMarts
    run: int


def plan(catalog: DataFrame, current: DataFrame) -> DataFrame:
    """Each listed edition with its match count, and ``failed``, the edition that stops its competition."""
    place = F.struct("year", "edition_id")
    listed = catalog.select("competition_code", "edition_id", "year").join(
        current.select("edition_id", "match_count"), "edition_id", "left")
    # A competition has few editions, at most some per year.
    first_missing = F.min(F.when(F.col("match_count").isNull(), place)).over(Window.partitionBy("competition_code"))
    return (listed.withColumn("failed", first_missing)
            .withColumn("loaded", F.col("failed").isNull() | (place < F.col("failed"))))


def strict_refresh(spark: SparkSession, editions: EditionStore, catalog: DataFrame, root: str,
                   raise_on_stop: bool = False) -> StrictRefresh:
    """Rebuild the marts under ``root`` of every competition whose listed editions are all available.

    With ``raise_on_stop``, the run ends with an error if any competition was
    stopped, after all others have their new marts.
    """
    tables = CompetitionMarts(spark, root)
    run = tables.next_batch()
    planned = stored(plan(catalog, editions.raw()), "competition-plan")
    complete = planned.where("failed IS NULL").select("competition_code", "edition_id")
    lay = Layers.from_current(editions.raw().select(*rawmod.RAW_COLUMNS).join(complete, "edition_id", "left_semi"))
    for name in EDITION_MARTS:
        tables.write(name, run, getattr(lay, name).join(complete, "edition_id"))
    records = lay.team_edition_records.join(complete, "edition_id")
    tables.write("team_records", run, marts.total_team_records(records, "competition_code"))
    rejected = editions.rejected().select("edition_id").distinct().withColumn("tried", F.lit(True))
    stops = planned.where(F.col("edition_id") == F.col("failed.edition_id")).join(rejected, "edition_id", "left")
    reason = F.when(F.col("tried"), "no_valid_fetch").otherwise("never_fetched").alias("reason")
    tables.write("stopped", run, stops.select("competition_code", "edition_id", reason))
    tables.write("versions", run, complete.select("competition_code").distinct())

    teams = (tables.read("team_records", "competition_code string").where(F.col("batch_id") == run)
             .groupBy("competition_code").agg(F.count(F.lit(1)).alias("teams")))
    summary = planned.groupBy("competition_code").agg(
        F.count(F.lit(1)).alias("listed"), F.count_if("loaded").alias("loaded"),
        F.coalesce(F.sum(F.when(F.col("loaded"), F.col("match_count"))), F.lit(0)).alias("matches"),
        F.first("failed")["edition_id"].alias("failed_edition_id"))
    is_complete = F.col("failed_edition_id").isNull()
    report = summary.join(teams, "competition_code", "left").select(
        *summary.columns, F.when(is_complete, "complete").otherwise("stopped").alias("status"),
        F.when(is_complete, F.coalesce("teams", F.lit(0))).alias("teams"))
    number = tables.stopped(run).count()
    if number:
        log.error("%d competitions stopped at an unavailable edition; see %s/stopped", number, tables.root)
        if raise_on_stop:
            raise StoppedCompetitions(f"{number} competitions have an unavailable edition")
    return StrictRefresh(report, tables, run)
