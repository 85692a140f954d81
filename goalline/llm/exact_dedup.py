"""Exact deduplication with a two-pass Bloom filter.

The first pass counts hashed digests in the counters of a blocked Bloom filter
and keeps one bit for every counter that was hit at least twice. The second
pass tests each row against those bits. Only rows whose bits are all set can
have a copy; they alone are shuffled by digest and compared exactly. All other
rows pass straight through.

Texts are equal when they are identical after every run of ASCII white space is
replaced by one space; a null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalline.llm import bloom
from goalline.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256, as lowercase hex, of the text with white space normalised."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256)


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                blocks: int = bloom.BLOCKS) -> DataFrame:
    """One row per document with the document that stands for its text.

    Returns id, keep_id (smallest id with an equal text), group_size, kept and
    text_sha256. Null ids never represent a group that has another id; an empty
    table gives no rows. ``blocks`` sizes the filter: a fuller one lets more rows
    without a copy through to the comparison, which changes the work but not the
    result.
    """
    digests = stored(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")),
                     "digests")
    repeats = bloom.build(digests, "digest", blocks, at_least=2)
    marked = bloom.mark(digests, repeats, "digest", "possible", blocks)
    possible = marked.where("possible").drop("possible")
    groups = stored(possible.groupBy("digest").agg(F.min("id").alias("keep_id"),
                                                   F.count(F.lit(1)).alias("group_size"))
                    .where("group_size > 1"), "copy-groups")
    once = (F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    repeated = possible.join(groups, "digest", "left").select(
        "id", "digest", F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"))
    return (marked.where("NOT possible").select("id", "digest", *once).unionByName(repeated)
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                blocks: int = bloom.BLOCKS) -> DataFrame:
    """The documents without exact copies: of equal texts the smallest id stays.

    Whole rows are returned with their own columns, whatever their names. Rows
    with a null id stay only if no other row has their text; of rows repeated
    with the same id one stays.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       text_digest(F.col(text_col)).alias("digest"))
    repeats = bloom.build(rows.select("digest"), "digest", blocks, at_least=2)
    marked = bloom.mark(rows, repeats, "digest", "possible", blocks)
    order = F.struct(F.col(f"row.`{id_col}`").isNull(), F.col(f"row.`{id_col}`"))
    first = (marked.where("possible").groupBy("digest").agg(F.min_by("row", order).alias("row")))
    return marked.where("NOT possible").select("row").unionByName(first.select("row")).select("row.*")
