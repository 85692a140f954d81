"""Packing tokenised documents into fixed windows without reordering them.

A window may end after a document, after a sentence or, at a higher price, at
regular places inside one. Dynamic programming over these places picks the
cuts with the least padding plus penalties for cut documents. Padding falls as a
window grows, so the best earlier cut is the front of a monotone queue.
"""

from __future__ import annotations

import os
import string
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalline.llm.bpe import SOLID, Memory, binary_runs
from goalline.llm.shingles import small_batches, text_bytes

SENTENCE_PENALTY, INSIDE_PENALTY = 8.0, 24.0  # in tokens of padding
KNOWN_PARTS = 400_000  # word parts that a worker remembers
ENCODED_BYTES = 1 << 20  # of text that are encoded at once
JOINED_PARTS = 1000  # that are encoded as one text
INSIDE_STEP = 32  # a sentence can be cut every so many tokens
BLOCK_TOKENS = 1 << 18  # windows are chosen for so many tokens at a time


def _bytes_in(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), [*chars.encode()])


ASCII_WORD = _bytes_in(string.ascii_letters + string.digits)
MARK = _bytes_in(string.punctuation.replace("'", ""))  # an apostrophe can begin a token such as 's
CLOSING = _bytes_in(".!?")
# Letters of two bytes, Latin ones with accents and Cyrillic ones, but for the one whose small form ends in an accent.
LETTER_PAIR = np.zeros((256, 256), bool)
for _letter in map(chr, [*range(0xC0, 0x180), *range(0x400, 0x480)]):
    LETTER_PAIR[tuple(_letter.encode())] = _letter.isalpha() and len(_letter.lower()) == 1


class WordTokenizer:
    """Ids of whole texts from a ``tokenizers`` file whose tokens never span white space.

    Texts are cut into words and marks, and each distinct part is encoded once.
    """

    def __init__(self, path: str):
        # A task has one core; threads of the tokenizer would only compete for it.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # A special token ends what stands before it.
        special = [(i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items()
                   if t.special and t.content.startswith("<|") and not (t.lstrip or t.rstrip or t.single_word)]
        self.divider_id, self.divider = special[0] if special else (None, "")
        self.known = Memory(KNOWN_PARTS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, each text's end, and the ends of words that close a sentence."""
        codes, distinct, counts, closing = cut_parts(texts)
        self.known.clear_if_full()
        if fresh := self.known.unknown(distinct):
            self._learn(fresh)
        ids, ends = self.known.look_up(self.known.find(distinct)[codes])
        ends = np.concatenate(([0], ends))
        return ids, ends[counts[1:]], ends[1:][closing]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)

    def _learn(self, parts: list[str]) -> None:
        """Encode new parts, many as one text with a special token behind each, which takes half the time."""
        joined = [p for p in parts if self.divider and "<|" not in p]
        alone = [p for p in parts if not self.divider or "<|" in p]
        found = [*map(self._ids, alone)]
        sizes = [np.array([*map(len, found)], np.int64)]
        for start in range(0, len(joined), JOINED_PARTS):
            ids = self._ids(self.divider.join([*joined[start:start + JOINED_PARTS], ""]))
            ends = np.flatnonzero(ids == self.divider_id)
            found.append(np.delete(ids, ends))
            sizes.append(np.diff(ends, prepend=-1) - 1)
        self.known.add(alone + joined, np.concatenate(found), np.concatenate(sizes))


def cut_parts(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """Cut texts into parts that the tokenizer encodes independently of each other.

    It ignores case and white space around words, and never joins a letter or digit
    with a punctuation mark, except in special tokens such as <|endoftext|>. Returns
    the number of each part among the distinct ones, the distinct parts, the offsets
    of each text's parts, and which parts end a word that closes a sentence.
    """
    data, bounds = text_bytes(texts)
    gap = (data == 0x20) | (data == 0x0A)
    gap[:-1] &= SOLID[data[1:]]
    filled = bounds[1:] > bounds[:-1]
    gap[bounds[1:][filled] - 1] = False  # what follows belongs to the next text
    word = np.concatenate(([False], gap[:-1])) if len(data) else gap
    word[bounds[:-1][filled]] = True
    cut = word.copy()
    if not ((data[:-1] == ord("<")) & (data[1:] == ord("|"))).any():
        after = ASCII_WORD[data[:-1]]
        after[1:] |= LETTER_PAIR[data[:-2], data[1:-1]]
        cut[1:] |= MARK[data[1:]] & after
        # Bytes from 0xC4 on may begin an accent that belongs to the letter before.
        upper = (data >= ord("A")) & (data <= ord("Z"))
        upper[:-1] &= data[1:] < 0xC4
        data = data + (upper * np.uint8(32))
    solid = ~gap
    data, word, cut = data[solid], word[solid], cut[solid]
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data))[:len(starts)]
    closing = CLOSING[data[ends - 1]] & np.append(word[starts[1:]], True)[:len(starts)]
    parts = pa.Array.from_buffers(pa.large_string(), len(starts), [
        None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
    places = bounds - np.concatenate(([0], np.cumsum(gap)))[bounds]
    return (np.asarray(parts.indices), parts.dictionary.to_numpy(zero_copy_only=False).tolist(),
            np.searchsorted(starts, places), closing)


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def encoded_runs(tokenizer: WordTokenizer, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Encode so few texts at a time that a worker's memory stays small: the first one's number, and what ``encode`` returns."""
    for start, run in small_batches(texts, ENCODED_BYTES):
        yield start, *tokenizer.encode(run)


def best_cuts(places: np.ndarray, penalties: np.ndarray, window: int, last: bool) -> np.ndarray:
    """Places (rising, the first one being the start) at which to cut.

    Neighbouring places lie at most ``window`` apart. If the stream goes on, the
    last cut is the cheapest of those a further window could start from.
    """
    at, cost = places.tolist(), penalties.tolist()
    total, back = [0.0] * len(at), [0] * len(at)
    queue = deque([(float(at[0]), 0)])  # (total + place, index), rising
    for j in range(1, len(at)):
        while at[queue[0][1]] < at[j] - window:
            queue.popleft()
        value, back[j] = queue[0]
        total[j] = value + window - at[j] + cost[j]
        own = total[j] + at[j]
        while queue and queue[-1][0] >= own:
            queue.pop()
        queue.append((own, j))
    j = len(at) - 1
    if not last:
        j = min(range(int(np.searchsorted(places, at[-1] - window)), len(at)), key=lambda i: (total[i], -i)) or j
    chosen = []
    while j:
        chosen.append(at[j])
        j = back[j]
    return np.array([at[0], *reversed(chosen)], np.int64)


class Packer:
    """Collects the documents of one partition and gives out packed pieces."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.ids, self.stops = np.empty(0, np.int64), np.empty(0, np.int64)
        # Of each document in hand: id, its first token's place (negative if packed in part), and its length.
        self.docs = [np.empty(0, np.int64) for _ in range(3)]

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, ends: np.ndarray, stops: np.ndarray) -> None:
        base = len(self.ids)
        starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
        self.ids = np.concatenate([self.ids, ids])
        self.stops = np.concatenate([self.stops, stops + base])
        self.docs = [np.concatenate(x) for x in zip(self.docs, (doc_ids, starts + base, ends - starts), strict=True)]

    def pack(self, last: bool) -> pa.RecordBatch:
        doc, start, length = self.docs
        ends = start + length
        kind = np.zeros(len(self.ids) + 1, np.uint8)
        kind[:-1:INSIDE_STEP], kind[self.stops], kind[ends] = 1, 2, 3
        places = np.flatnonzero(kind)
        penalties = np.array([0.0, INSIDE_PENALTY, SENTENCE_PENALTY, 0.0])[kind[places]]
        cuts = best_cuts(places, penalties, self.window, last)
        edges = np.unique(np.concatenate([cuts, ends[ends < cuts[-1]]]))
        at, size = edges[:-1], np.diff(edges)
        of = np.searchsorted(ends, at, "right")
        window = np.searchsorted(cuts, at, "right") - 1
        out = pa.RecordBatch.from_arrays(
            [*map(pa.array, (doc[of], at - start[of], size, length[of], self.sequence + window, at - cuts[window])),
             binary_runs(self.ids[:cuts[-1]], edges)],
            ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])
        self.sequence += len(cuts) - 1
        done = cuts[-1]
        self.ids, self.stops = self.ids[done:], self.stops[self.stops > done] - done
        self.docs = [doc[ends > done], start[ends > done] - done, length[ends > done]]
        return out


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack every whole text, followed by ``end_id``, into sequences of at most ``window`` tokens.

    Returns one row per piece: the document's id, the piece's start and length in
    the document, doc_tokens (with the end id), sequence_id, its offset in the
    sequence, and token_ids as little-endian unsigned 32-bit integers. Documents
    keep the order of their partition; each partition fills sequences of its own,
    of which only the last may be short. A null text is a document of the end id
    alone. ``tokenizer`` is a file that every executor can open.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for first, block in small_batches(batch.column(1)):
                for start, ids, ends, stops in encoded_runs(word_tokenizer(tokenizer), block):
                    added = np.arange(1, len(ends) + 1)
                    # A sentence that ends its document moves with it, behind the end id.
                    stops = stops[ends[np.searchsorted(ends, stops)] != stops]
                    packer.add(np.asarray(batch.column(0).slice(first + start, len(ends))), np.insert(ids, ends, end_id),
                               ends + added, stops + np.searchsorted(ends, stops))
                if len(packer.ids) >= BLOCK_TOKENS:
                    yield packer.pack(last=False)
        if len(packer.ids):
            yield packer.pack(last=True)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = ("id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary")
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
