"""Byte-level BPE for vocabularies that list tokens by rank.

Most pieces of a text are tokens as they stand. A minimal perfect hash of all
tokens finds these for a whole batch at once. Each remaining piece is a chain of
linked bytes with a heap of the pairs that can be merged, lowest rank first.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalline.llm.bpe import PIECES, binary_runs, cut_words, gather
from goalline.llm.shingles import PRIME, mix, small_batches, text_bytes

REMEMBERED = 300_000  # merged pieces that a worker keeps, each of at most so many bytes:
SHORT = 64


class PerfectHash:
    """Gives each of n distinct 64-bit keys its own place from 0 to n - 1.

    On every level the keys left over are dealt to twice as many slots. A key alone
    in its slot stays there; those that collide go on to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.order = np.empty(0, np.int64)  # which key has each place
        index = np.arange(len(keys))
        while len(index):
            slot = self._slots(keys[index], len(self.levels), 2 * len(index))
            alone = np.bincount(slot, minlength=2 * len(index)) == 1
            self.levels.append(np.where(alone, len(self.order) + np.cumsum(alone) - 1, -1))
            settled = alone[slot]
            self.order = np.concatenate([self.order, index[settled][np.argsort(slot[settled])]])
            index = index[~settled]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        shift = np.uint64(level * int(PRIME) % (1 << 64))
        return (mix(keys + shift) % np.uint64(size)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; any place, or -1, for one that was not given at the start."""
        found = np.full(len(keys), -1)
        for level, table in enumerate(self.levels):
            open_ = np.flatnonzero(found < 0)
            found[open_] = table[self._slots(keys[open_], level, len(table))]
        return found


class RankedVocabulary:
    """Encoder and decoder for a file with one base64 token and its rank, which is its id, per line."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {b64decode(token): int(rank) for token, rank in filter(None, map(bytes.split, lines))}
        ids = np.fromiter(self.ranks.values(), np.int64, len(self.ranks))
        lengths = np.fromiter(map(len, self.ranks), np.int64, len(self.ranks))
        self.sizes = np.zeros(ids.max() + 1, np.int64)
        self.sizes[ids] = lengths
        self.data = np.frombuffer(b"".join(sorted(self.ranks, key=self.ranks.__getitem__)), np.uint8)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.powers = np.multiply.accumulate(np.full(lengths.max(), PRIME))
        ids = np.sort(ids)
        keys = self._keys(self.data, self.sizes[ids])
        if len(np.unique(keys)) < len(keys):
            raise ValueError(f"two tokens of {path} have the same key")
        self.hash = PerfectHash(keys)
        self.id_at = ids[self.hash.order]
        self.merge_short = lru_cache(REMEMBERED)(self.merge)

    def _keys(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """A 64-bit key for each run of bytes; none is empty or longer than the longest token."""
        starts = np.cumsum(sizes) - sizes
        place = np.arange(len(data)) - np.repeat(starts, sizes)
        return mix(np.add.reduceat((data + np.uint64(1)) * self.powers[place], starts))

    def whole_tokens(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The id of each run of bytes that is a token, else -1."""
        found = np.full(len(bounds) - 1, -1)
        sizes = np.diff(bounds)
        short = np.flatnonzero(sizes <= len(self.powers))
        if not len(short):
            return found
        place = self.hash.places(self._keys(gather(data, bounds[short], sizes[short])[0], sizes[short]))
        token = self.id_at[place]
        likely = (place >= 0) & (self.sizes[token] == sizes[short])
        short, token = short[likely], token[likely]
        if len(short):  # other runs can share a token's place, so the bytes decide
            size = sizes[short]
            same = gather(data, bounds[short], size)[0] == gather(self.data, self.starts[token], size)[0]
            same = np.logical_and.reduceat(same, np.cumsum(size) - size)
            found[short[same]] = token[same]
        return found

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece after all merges, the leftmost of equal rank first."""
        n, rank_of = len(piece), self.ranks.get
        end, before = [*range(1, n + 1)], [*range(-1, n - 1)]  # of the part that starts at each byte
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = end[start]
            if not start < middle < stop or end[middle] != stop:
                continue  # one of the two parts has been merged with another since
            end[start], end[middle] = stop, 0
            if stop < n:
                before[stop] = start
                after = end[stop]
                if (rank := rank_of(piece[start:after])) is not None:
                    heappush(heap, (rank, start, after))
            if start:
                left = before[start]
                if (rank := rank_of(piece[left:stop])) is not None:
                    heappush(heap, (rank, left, stop))
        ids, at = [], 0
        while at < n:
            ids.append(self.ranks[piece[at:end[at]]])
            at = end[at]
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the offsets of each text in it."""
        codes, words, counts = cut_words(texts)
        split = [PIECES.findall(word) for word in words]
        data, bounds = text_bytes(pa.array(chain.from_iterable(split), pa.large_string()))
        whole = self.whole_tokens(data, bounds)
        raw, missing = data.tobytes(), np.flatnonzero(whole < 0)
        merged = [(self.merge_short if b - a <= SHORT else self.merge)(raw[a:b])
                  for a, b in zip(bounds[missing].tolist(), bounds[missing + 1].tolist(), strict=True)]
        sizes = np.ones(len(whole), np.int64)
        sizes[missing] = [*map(len, merged)]
        ids = np.repeat(whole, sizes)
        ids[ids < 0] = [*chain.from_iterable(merged)]
        of_word = np.concatenate(([0], np.cumsum(sizes)))[np.cumsum([0, *map(len, split)])]
        ids, ends = gather(ids, of_word[codes], np.diff(of_word)[codes])
        return ids, np.concatenate(([0], ends))[counts]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The bytes of each run of ids as Arrow binary values."""
        data, ends = gather(self.data, self.starts[ids], self.sizes[ids])
        bounds = np.concatenate(([0], ends))[offsets]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                     [None, pa.py_buffer(bounds), pa.py_buffer(data)]).cast(pa.binary())


@lru_cache(maxsize=2)
def vocabulary(path: str) -> RankedVocabulary:
    return RankedVocabulary(path)


def encode_and_decode(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text and the bytes decoded from them: id, token_ids, decoded.

    ``ranks`` is a file that every executor can open. ``token_ids`` holds
    little-endian unsigned 32-bit integers. There are no special tokens: their
    strings are text like any other. A null text counts as empty and has no ids.
    Repeated rows give repeated results, and other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in small_batches(batch.column(1)):
                ids, offsets = vocabulary(ranks).encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), binary_runs(ids, offsets),
                     vocabulary(ranks).decode(ids, offsets)], ["id", "token_ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, token_ids binary, decoded binary").withColumnRenamed("id", id_col))
