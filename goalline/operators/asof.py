"""As-of lookups: for each probe, the best fetch among those landed by then.

"Best" is the maximum of ``(fetched_at, fetch_id)``, which is not ordered by
landing time, so this is a running maximum over landings followed by an as-of
join of probes onto it. Both are computed per edition, but a single edition
(a live tournament) may carry a large share of fetches and probes, so rows are
cut into time buckets: a small table with one row per active (edition,
bucket) gives the best fetch landed in any earlier bucket, and a window over
(edition, bucket) finishes the job inside each bucket. No window ever holds a
whole edition's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the time buckets; a bucket bounds the rows one window sorts.
DEFAULT_BUCKET_SECONDS = 3_600


def best_fetch_as_of(fetches: DataFrame, probes: DataFrame, probe_key: str, probe_time: str,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``(probe_key, fetch_id)`` for every probe: the fetch of the probe's
    edition with the greatest ``(fetched_at, fetch_id)`` among ``fetches``
    landed at or before ``probe_time``; NULL when there is none.

    ``fetches`` holds valid fetches (``edition_id, fetch_id, fetched_at,
    landed_at``); ``probes`` holds ``edition_id``, a unique ``probe_key`` and
    ``probe_time``.
    """
    width = F.lit(bucket_seconds * 1_000_000)
    f = fetches.select("edition_id", F.col("landed_at").alias("_t"),
                       F.struct("fetched_at", "fetch_id").alias("_key"))
    f = f.withColumn("_b", F.floor(F.unix_micros("_t") / width))
    key_type = f.schema["_key"].dataType
    p = probes.select("edition_id", F.col(probe_key).alias("_probe"),
                      F.col(probe_time).alias("_t"))
    p = p.withColumn("_b", F.floor(F.unix_micros("_t") / width))

    # One row per active (edition, bucket): best fetch landed in earlier buckets.
    active = (f.groupBy("edition_id", "_b").agg(F.max("_key").alias("_bucket_best"))
              .unionByName(p.select("edition_id", "_b").distinct()
                           .withColumn("_bucket_best", F.lit(None).cast(key_type)))
              .groupBy("edition_id", "_b").agg(F.max("_bucket_best").alias("_bucket_best")))
    before = active.select(
        "edition_id", "_b",
        F.max("_bucket_best").over(Window.partitionBy("edition_id").orderBy("_b")
                                   .rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))

    # Inside a bucket, fetches sort before probes at the same instant.
    events = (f.select("edition_id", "_b", "_t", F.lit(0).alias("_kind"), "_key",
                       F.lit(None).cast(p.schema["_probe"].dataType).alias("_probe"))
              .unionByName(p.select("edition_id", "_b", "_t", F.lit(1).alias("_kind"),
                                    F.lit(None).cast(key_type).alias("_key"), "_probe")))
    running = Window.partitionBy("edition_id", "_b").orderBy("_t", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = (events.withColumn("_within", F.max("_key").over(running))
              .where(F.col("_kind") == 1).select("edition_id", "_b", "_probe", "_within"))
    best = F.greatest(F.col("_before"), F.col("_within"))
    return (within.join(before, ["edition_id", "_b"], "left")
            .select(F.col("_probe").alias(probe_key), best.getField("fetch_id").alias("fetch_id")))
