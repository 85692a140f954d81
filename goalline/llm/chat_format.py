"""Conversations as training text, assembled column by column.

Every turn becomes ``<|role|>``, a line break, its text, ``<|end|>`` and a line
break. Control strings inside roles and texts get a backslash after their first
character, and one more if they have some already, so that the text can be read
back exactly and never poses as markup.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Starts of this template's marks, and the control strings of other common ones.
ESCAPE = r"([<\[])(\\*)(\||/?s>|/?INST\]|/?<?/?SYS>)"
UNESCAPE = r"([<\[])\\(\\*)(\||/?s>|/?INST\]|/?<?/?SYS>)"
# In a role, the end of its own mark too.
ESCAPE_ROLE, UNESCAPE_ROLE = r"(\|)(\\*)(>)", r"(\|)\\(\\*)(>)"
OPEN, AFTER_ROLE, CLOSE = b"<|", b"|>\n", b"<|end|>\n"
LEARNED = "assistant"


def _pieces(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of an Arrow string array with the start and length of each value."""
    values = pc.fill_null(values, "").cast(pa.large_string())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = values.buffers()[2]
    return np.frombuffer(data, np.uint8) if data and len(data) else np.empty(0, np.uint8), offsets[:-1], np.diff(offsets)


def assemble(turns: pa.ListArray) -> tuple[pa.Array, pa.Array]:
    """Formatted conversations and the (start, length) of their learned spans, in characters.

    ``turns`` holds structs with role and text. All lengths are known before any
    byte is copied, so one buffer takes the headers and contents of the batch.
    """
    offsets = np.asarray(turns.offsets) - turns.offsets[0].as_py()
    flat = turns.flatten()
    role = pc.replace_substring_regex(pc.fill_null(flat.field("role"), ""), ESCAPE, r"\1\\\2\3")
    role = pc.replace_substring_regex(role, ESCAPE_ROLE, r"\1\\\2\3")
    text = pc.replace_substring_regex(pc.fill_null(flat.field("text"), ""), ESCAPE, r"\1\\\2\3")
    n = len(flat)
    constant = [(np.frombuffer(c, np.uint8), np.zeros(n, np.int64), np.full(n, len(c))) for c in (OPEN, AFTER_ROLE, CLOSE)]
    columns = [constant[0], _pieces(role), constant[1], _pieces(text), constant[2]]
    lengths = np.stack([c[2] for c in columns], axis=1) if n else np.zeros((0, 5), np.int64)
    ends = np.cumsum(lengths.reshape(-1)).reshape(lengths.shape)
    out = np.empty(int(ends[-1, -1]) if n else 0, np.uint8)
    for k, (data, starts, sizes) in enumerate(columns):
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        out[np.repeat(ends[:, k] - sizes, sizes) + within] = data[np.repeat(starts, sizes) + within]
    turn_ends = np.concatenate(([0], ends[:, -1]))
    formatted = pa.Array.from_buffers(pa.large_string(), len(turns), [
        None, pa.py_buffer(turn_ends[offsets].astype(np.int64)), pa.py_buffer(out)])
    # Spans count characters: the bytes that do not continue a character.
    characters = np.concatenate(([0], np.cumsum((out & 0xC0) != 0x80)))
    begin, end = characters[ends[:, 3] - lengths[:, 3]], characters[ends[:, 3]]
    conversation = np.repeat(np.arange(len(turns)), np.diff(offsets))
    learned = np.asarray(pc.equal(pc.fill_null(flat.field("role"), ""), LEARNED)).astype(bool)
    base = characters[turn_ends[offsets[:-1]]][conversation]
    spans = pa.StructArray.from_arrays([pa.array((begin - base)[learned]), pa.array((end - begin)[learned])],
                                       ["start", "length"])
    counts = np.bincount(conversation[learned], minlength=len(turns))
    return formatted.cast(pa.string()), pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), spans)


def format_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One formatted text for each conversation, with the spans a model learns from.

    ``turns`` has the id, turn, role and text. Turns are ordered by number, then
    role and text; repeated rows stay. A null role or text counts as empty. A
    conversation becomes one value, so it must fit into a task.
    """
    grouped = turns.groupBy(F.col(id_col).alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *assemble(batch.column(1))],
                                             ["id", "formatted", "learned"])

    kind = turns.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, formatted string, learned array<struct<start:long,length:long>>"
    return grouped.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, UNESCAPE, "$1$2$3")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    marked = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda part: part != "")
    return F.transform(marked, lambda part: F.struct(
        unescape(F.regexp_replace(F.regexp_extract(part, r"(?s)^<\|(.*?)\|>\n", 1), UNESCAPE_ROLE, "$1$2$3")).alias("role"),
        unescape(F.regexp_extract(part, r"(?s)^<\|.*?\|>\n(.*)$", 1)).alias("text")))


def read_learned(formatted: Column, learned: Column) -> Column:
    """The texts under the loss mask, one after the other."""
    return F.array_join(F.transform(learned, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
