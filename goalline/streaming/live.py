"""Live raw layer, quarantine, load log and marts, kept current by a stream of fetch rows.

Each micro-batch is a batch of the edition store: it adds its fetches, computes the
marts of the editions whose document changes from their new documents alone, and
then puts the new versions in force. The work follows the size of the batch, not of
what is held; only the small table of versions is read as a whole. A batch that was
stopped at any write runs again under its number with the same result.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from goalline import schemas
from goalline.operators import marts
from goalline.plans.layers import Layers
from goalline.sources import raw as rawmod
from goalline.sources.store import EditionStore

EDITION_MARTS = ["standings", "top_scorers", "scoring_trends", "knockout_upsets", "team_edition_records"]


def landed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1,
                  schema=schemas.EDITION_DOCS) -> DataFrame:
    """Landed fetch rows as a stream of Parquet files, oldest files first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", "false").parquet(landing_dir))


@cache
def _mart_schema(spark: SparkSession, name: str) -> str:
    """The columns of a mart, as built from no documents."""
    none = spark.createDataFrame([], schemas.RAW_EDITIONS)
    return ", ".join(f"{c} {t}" for c, t in getattr(Layers.from_current(none, persist=False), name).dtypes)


class LiveTables:
    """The stored live tables under ``root`` and the micro-batch handler."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = EditionStore(spark, root)

    def raw(self) -> DataFrame:
        return self.store.raw()

    def rejected(self) -> DataFrame:
        return self.store.rejected()

    def load_log(self) -> DataFrame:
        return self.store.load_log()

    def mart(self, name: str) -> DataFrame:
        """The current rows of a mart; team records are totals of the current rows per edition."""
        if name == "team_records":
            return marts.total_team_records(self.mart("team_edition_records"))
        return self.store.current(name, _mart_schema(self.spark, name))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` handler."""
        changes = self.store.add_fetches(batch, batch_id)
        new = self.store.valid_fetches(batch_id).join(changes.select("edition_id"), "edition_id", "left_semi")
        lay = Layers.from_current(new.select(*rawmod.RAW_COLUMNS))
        for name in EDITION_MARTS:
            self.store.write(name, batch_id, getattr(lay, name))
        self.store.put_in_force(changes, batch_id)

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        writer = (stream.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", checkpoint))
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        return writer.start()


def run_available(spark: SparkSession, landing_dir: str, root: str, files_per_trigger: int = 1) -> LiveTables:
    """Process every file landed so far, micro-batch by micro-batch, and
    return the live tables. The checkpoint under ``root`` lets a later call
    continue where this one stopped."""
    live = LiveTables(spark, root)
    query = live.start(landed_stream(spark, landing_dir, files_per_trigger),
                       f"{root}/_checkpoint")
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return live
