"""Serving edition requests from a request stream joined with the document
stream, each answered as of its request time.

Two streams feed one set of tables under a root folder:

* the fetch stream (in landing order) adds the figures of each valid fetch
  (``figures``, deduplicated by fetch id) and advances ``progress``, the latest
  ``landed_at`` read. Every fetch landed up to ``progress`` has been read.
* the request stream (in request order) stores requests (``requests``,
  partitioned by day) and answers at once those whose time is already
  covered by ``progress``.

When the fetch stream advances ``progress`` from P to P', it answers the
stored requests with P < requested_at <= P' (a day-pruned range scan, never a
scan of all pending requests). The fetch handler writes ``progress`` before
it scans and the request handler stores before it reads ``progress``, so a
request is never missed; an answer found by both handlers is the same answer
and is de-duplicated on read. Answers are written per stream and batch id,
so a replayed micro-batch overwrites its own output instead of adding to it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline import schemas
from goalline.operators import documents
from goalline.plans import service
from goalline.sources import store
from goalline.streaming.live import landed_stream

ANSWER_SCHEMA = "request_id long, edition_id long, fetch_id long, status int, result_rows long"
FIGURE_SCHEMA = ("fetch_id long, edition_id long, fetched_at timestamp, landed_at timestamp, "
                 "match_count int, _standings int, _scorers int")
REQUEST_SCHEMA = ("request_id long, edition_id long, endpoint string, requested_at timestamp, "
                  "row_limit int")


class RequestAnswers:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ---- stored state -----------------------------------------------------------

    def progress(self):
        if not store.exists(self.spark, self.path("progress")):
            return None
        row = self.spark.read.schema("progress timestamp").parquet(self.path("progress")).agg(
            F.max("progress").alias("p")).first()
        return row["p"]

    def figures(self) -> DataFrame:
        if not store.exists(self.spark, self.path("figures")):
            return self.spark.createDataFrame([], FIGURE_SCHEMA)
        cols = [f.split()[0] for f in FIGURE_SCHEMA.split(", ")]
        return (self.spark.read.schema(FIGURE_SCHEMA).parquet(self.path("figures"))
                .select(*cols).dropDuplicates(["fetch_id"]))

    def requests(self) -> DataFrame:
        if not store.exists(self.spark, self.path("requests")):
            return self.spark.createDataFrame([], REQUEST_SCHEMA)
        return (self.spark.read.schema(REQUEST_SCHEMA + ", day date").parquet(self.path("requests"))
                .select(*[f.split()[0] for f in REQUEST_SCHEMA.split(", ")], "day"))

    def answers(self) -> DataFrame:
        """Every answer once."""
        if not store.exists(self.spark, self.path("answers")):
            return self.spark.createDataFrame([], ANSWER_SCHEMA)
        cols = [f.split()[0] for f in ANSWER_SCHEMA.split(", ")]
        return (self.spark.read.schema(ANSWER_SCHEMA).parquet(self.path("answers"))
                .select(*cols).dropDuplicates(["request_id"]))

    def _write_answers(self, answered: DataFrame, source: str, batch_id: int) -> None:
        answered.write.mode("overwrite").parquet(self.path(f"answers/source={source}/batch_id={batch_id}"))

    # ---- handlers -----------------------------------------------------------------

    def process_fetches(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            figures = documents.fetch_figures(batch, service.REQUEST_FIGURES)
            figures.write.mode("overwrite").parquet(self.path(f"figures/batch_id={batch_id}"))
            before = self.progress()
            latest = batch.agg(F.max("landed_at").alias("progress"))
            after = latest.first()["progress"]
            if after is not None and (before is None or after > before):
                self._answer_range(before, after, "fetches", batch_id)
            # Stored last: a batch that stopped earlier answers its range again.
            latest.write.mode("overwrite").parquet(self.path(f"progress/batch_id={batch_id}"))
        finally:
            batch.unpersist()

    def process_requests(self, batch: DataFrame, batch_id: int) -> None:
        req = service.edition_requests(batch).withColumn("day", F.to_date("requested_at"))
        req.write.mode("overwrite").partitionBy("day").parquet(
            self.path(f"requests_in/batch_id={batch_id}"))
        stored = (self.spark.read.schema(REQUEST_SCHEMA + ", day date")
                  .parquet(self.path(f"requests_in/batch_id={batch_id}"))
                  .select(*[f.split()[0] for f in REQUEST_SCHEMA.split(", ")], "day"))
        stored.write.mode("append").partitionBy("day").parquet(self.path("requests"))
        now = self.progress()
        if now is not None:
            ready = stored.where(F.col("requested_at") < F.lit(now))  # more rows may land at that very time
            self._write_answers(service.answer_from_figures(ready.drop("day"), self.figures()),
                                "requests", batch_id)

    def _answer_range(self, after, until, source: str, batch_id: int) -> None:
        req = self.requests()
        # The day bounds only prune partitions; they are one day wider on each
        # side so that time-zone differences between Python and the session
        # never drop a day. The exact bounds are on requested_at.
        slack = dt.timedelta(days=1)
        cond = F.col("requested_at") < F.lit(until)
        days = F.col("day") <= F.lit((until + slack).date())
        if after is not None:
            cond = cond & (F.col("requested_at") >= F.lit(after))
            days = days & (F.col("day") >= F.lit((after - slack).date()))
        ready = req.where(days & cond).dropDuplicates(["request_id"]).drop("day")
        self._write_answers(service.answer_from_figures(ready, self.figures()), source, batch_id)

    def finish(self) -> None:
        """At the end of the input every fetch has been read: answer the
        requests still waiting for later fetches. Each call adds its answers to
        those of earlier ones."""
        answered = self.answers().select("request_id")
        waiting = (self.requests().dropDuplicates(["request_id"]).drop("day")
                   .join(answered, "request_id", "left_anti"))
        self._write_answers(service.answer_from_figures(waiting, self.figures()), f"end-{uuid.uuid4().hex[:12]}", 0)


def run_available(spark: SparkSession, fetch_landing: str, request_landing: str, root: str,
                  files_per_trigger: int = 1) -> RequestAnswers:
    """Process all landed requests, then all landed fetches. Each stream keeps its
    own checkpoint under ``root``, so a later call goes on where this one stopped.
    Requests later than the last fetch wait; ``finish`` answers them once no more
    fetches can come."""
    state = RequestAnswers(spark, root)
    requests = landed_stream(spark, request_landing, files_per_trigger, schemas.REPORT_REQUESTS)
    fetches = landed_stream(spark, fetch_landing, files_per_trigger)
    for stream, handler, name in ((requests, state.process_requests, "requests"),
                                  (fetches, state.process_fetches, "fetches")):
        query = (stream.writeStream.foreachBatch(handler)
                 .option("checkpointLocation", f"{root}/_checkpoint_{name}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return state
