"""Byte-level BPE encoding and decoding.

Each piece of text keeps a segment tree over the ranks of its adjacent pairs.
The root is the leftmost pair of lowest rank; merging it changes at most three
leaves, whose paths are updated, until no pair can be merged. Distinct short
pieces of a batch are merged side by side in numpy, one merge of each at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalline.llm.shingles import small_batches, text_bytes

# The split pattern of byte-level BPE vocabularies.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                       r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Bytes that begin a character which is certainly not white space.
SOLID = np.array([0x20 < b < 0x80 or b > 0xC2 and b not in (0xE1, 0xE2, 0xE3) for b in range(256)])
NEVER = np.int64(1 << 60)
SIDE_BY_SIDE = 64  # longest piece, in bytes, that is merged side by side with others
KNOWN = 250_000  # words, and pieces, remembered by one worker before it starts afresh


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in such a vocabulary."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class BytePairCodec:
    """Encoder and decoder for one vocabulary file in the JSON format of ``tokenizers``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        letters = byte_letters()
        self.byte_ids = np.array([vocab[c] for c in letters], np.int64)
        self.size = max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in reversed([*enumerate(merges)])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        of_letter = {c: b for b, c in enumerate(letters)}
        tokens = [b""] * self.size
        for token, i in vocab.items():
            tokens[i] = bytes(of_letter[c] for c in token) if set(token) <= of_letter.keys() else token.encode()
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_ends = np.cumsum([len(t) for t in tokens])
        self.token_sizes = np.diff(self.token_ends, prepend=0)
        self.pieces, self.words = Memory(), Memory()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or ``NEVER`` where it cannot be merged or one side is missing."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.order[at], NEVER)

    def _merge_side_by_side(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of similar length, and how many each has; row i of every array belongs to piece i."""
        sizes = np.array([len(p) for p in pieces])
        width = 1 << int(sizes.max() - 1).bit_length() if sizes.max() > 1 else 1
        n = len(pieces)
        inside = np.arange(width + 1) < sizes[:, None]
        symbols = np.full((n, width + 1), -1, np.int64)
        symbols[inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 2).clip(max=width), (n, 1))  # the last column is always empty
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), NEVER)
        tree[:, width:] = self._rank(symbols[:, :-1], symbols[:, 1:])
        tree[:, width:] = np.where(tree[:, width:] < NEVER, tree[:, width:] * width + np.arange(width), NEVER)
        for k in range(width - 1, 0, -1):
            tree[:, k] = np.minimum(tree[:, 2 * k], tree[:, 2 * k + 1])
        top = 1 if width > 1 else width
        rows = np.flatnonzero(tree[:, top] < NEVER)
        while len(rows):
            rank, at = np.divmod(tree[rows, top], width)
            gone = after[rows, at]
            following = after[rows, gone]
            symbols[rows, at] = self.merged[rank]
            symbols[rows, gone] = -1
            after[rows, at] = following
            before[rows, following] = at
            left = before[rows, at]
            here = self._rank(symbols[rows, at], symbols[rows, following])
            there = np.where(left >= 0, self._rank(symbols[rows, left], symbols[rows, at]), NEVER)
            for leaf, value in ((gone, NEVER), (at, here), (left, there)):
                ok = (leaf >= 0) & (leaf < width)
                r, node = rows[ok], leaf[ok] + width
                value = np.broadcast_to(value, len(rows))[ok]
                tree[r, node] = np.where(value < NEVER, value * width + leaf[ok], NEVER)
                for _ in range(width.bit_length() - 1):
                    node >>= 1
                    tree[r, node] = np.minimum(tree[r, 2 * node], tree[r, 2 * node + 1])
            rows = rows[tree[rows, top] < NEVER]
        left_over = symbols >= 0
        return symbols[left_over], left_over.sum(axis=1)

    def _merge_alone(self, piece: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The same for one long piece, whose tree would waste space beside short ones."""
        symbols = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        n = len(symbols)
        width = 1 << (n - 1).bit_length()
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        never = (int(NEVER), n)
        tree = [never] * (2 * width)
        for i in range(n - 1):
            tree[width + i] = (self.ranks.get((symbols[i], symbols[i + 1]), never[0]), i)
        for k in range(width - 1, 0, -1):
            tree[k] = min(tree[2 * k], tree[2 * k + 1])
        while tree[1][0] < never[0]:
            rank, at = tree[1]
            gone = after[at]
            symbols[at], symbols[gone] = int(self.merged[rank]), -1
            after[at] = following = after[gone]
            if following < n:
                before[following] = at
            left = before[at]
            changed = [(gone, never), (at, never if following >= n else (
                self.ranks.get((symbols[at], symbols[following]), never[0]), at))]
            if left >= 0:
                changed.append((left, (self.ranks.get((symbols[left], symbols[at]), never[0]), left)))
            for leaf, value in changed:
                node = width + leaf
                tree[node] = value
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        ids = np.array([s for s in symbols if s >= 0], np.int64)
        return ids, np.array([len(ids)])

    def _merge(self, pieces: list[str]) -> None:
        """Merge pieces not met before, shortest first, and remember them."""
        coded = sorted((p.encode() for p in pieces), key=len)
        found, sizes = [], []
        start = 0
        while start < len(coded):  # one width at a time, longer pieces one by one
            width = 1 << (len(coded[start]) - 1).bit_length()
            stop = start + 1
            while stop < len(coded) and len(coded[stop]) <= min(width, SIDE_BY_SIDE) and stop - start < 20_000:
                stop += 1
            ids, size = self._merge_side_by_side(coded[start:stop]) if width <= SIDE_BY_SIDE else \
                self._merge_alone(coded[start])
            found.append(ids)
            sizes.append(size)
            start = stop
        self.pieces.add([b.decode() for b in coded], np.concatenate(found), np.concatenate(sizes))

    def _learn(self, words: list[str]) -> None:
        """Split words not met before at special tokens and into pieces, and remember their ids."""
        split = []
        for word in words:
            own, at = [], 0
            if any(token in word for token in self.special):
                for m in self.special_pattern.finditer(word):
                    own += [*PIECES.findall(word[at:m.start()]), m[0]]
                    at = m.end()
            split.append(own + PIECES.findall(word[at:]))
        pieces = [p for own in split for p in own]
        if not self.pieces.places and self.special:
            self.pieces.add([*self.special], np.array([*self.special.values()]), np.ones(len(self.special), np.int64))
        if fresh := self.pieces.unknown(pieces):
            self._merge(fresh)
        ids, ends = self.pieces.look_up(self.pieces.find(pieces))
        of_word = np.concatenate(([0], ends))[np.cumsum([0, *map(len, split)])]
        self.words.add(words, ids, np.diff(of_word))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the offsets of each text in it."""
        codes, distinct, counts = cut_words(texts)
        for memory in (self.words, self.pieces):
            memory.clear_if_full()
        if new := self.words.unknown(distinct):
            self._learn(new)
        ids, ends = self.words.look_up(self.words.find(distinct)[codes])
        return ids, np.concatenate(([0], ends))[counts]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text of each run of ids; bytes that are not UTF-8 become replacement characters."""
        sizes = self.token_sizes[ids]
        data, ends = gather(self.token_bytes, self.token_ends[ids] - sizes, sizes)
        bounds = np.concatenate(([0], ends))[offsets]
        raw = data.tobytes()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``values`` one after the other, and where each one ends."""
    ends = np.cumsum(sizes, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - sizes), sizes)], ends


def cut_words(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Cut texts before each space or line break that a word follows.

    Returns the number of each part among the distinct ones, the distinct parts,
    and the offsets of each text's parts. No token of the vocabularies used here
    spans such a cut, so parts can be encoded one by one. A null text has none.
    """
    data, bounds = text_bytes(texts)
    cut = (data == 0x20) | (data == 0x0A)
    cut[:-1] &= SOLID[data[1:]]
    filled = bounds[1:] > bounds[:-1]
    cut[bounds[1:][filled] - 1] = False  # what follows belongs to the next text
    cut[bounds[:-1][filled]] = True
    starts = np.flatnonzero(cut)
    parts = pa.Array.from_buffers(pa.large_string(), len(starts), [
        None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
    return np.asarray(parts.indices), parts.dictionary.to_pylist(), np.searchsorted(starts, bounds)


class Memory:
    """Ids of strings met before, stored in one array; it starts afresh when it holds more than ``limit``."""

    def __init__(self, limit: int = KNOWN):
        self.limit = limit
        self.places: dict[str, int] = {}
        self.ids, self.starts = np.empty(0, np.int64), np.zeros(1, np.int64)

    def clear_if_full(self) -> None:
        if len(self.places) > self.limit:
            self.__init__(self.limit)

    def unknown(self, strings: list[str]) -> list[str]:
        return [*dict.fromkeys(s for s in strings if s not in self.places)]

    def add(self, strings: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.places.update(zip(strings, range(len(self.places), len(self.places) + len(strings)), strict=True))
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def find(self, strings: list[str]) -> np.ndarray:
        return np.fromiter(map(self.places.__getitem__, strings), np.int64, len(strings))

    def look_up(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the strings at these places one after the other, and the end of each."""
        return gather(self.ids, self.starts[at], self.starts[at + 1] - self.starts[at])


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    return BytePairCodec(path)


def binary_runs(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow binary value for each run: its ids as little-endian unsigned 32-bit integers."""
    data = ids.astype("<u4")
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer((offsets * 4).astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def encode_and_decode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text and the text decoded from them: id, token_ids, decoded.

    ``vocabulary`` is a file that every executor can open. ``token_ids`` holds
    little-endian unsigned 32-bit integers. A null text counts as empty and has
    no ids; strings of special tokens become those tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in small_batches(batch.column(1)):
                ids, offsets = codec(vocabulary).encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), binary_runs(ids, offsets),
                     pa.array(codec(vocabulary).decode(ids, offsets), pa.string())], ["id", "token_ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, token_ids binary, decoded string").withColumnRenamed("id", id_col))
