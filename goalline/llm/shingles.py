"""Vectorised hashing of words and word shingles for a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PRIME = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(PRIME), -1, 1 << 64))
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
BATCH_BYTES = 4 << 20
SUMMED_BYTES = 1 << 17  # hashed at a time; workers keep tables of powers of this length


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    table = np.full(n, np.uint64(base))
    table[0] = 1
    return np.multiply.accumulate(table)


def small_batches(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut an Arrow string array into runs of at most ``limit`` bytes, or one text, each with its start."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0)), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, null ones being empty, and the offsets of each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word of every text, and the offsets of each text's words.

    Words are runs of anything but ASCII white space; a null text has none.
    """
    data, bounds = text_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    # White space around each word; the edge of a text ends a word as well.
    solid = ~IS_SPACE[data]
    starts_here = solid.copy()
    starts_here[1:] &= ~solid[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    starts_here[edges] = solid[edges]
    starts = np.flatnonzero(starts_here)
    ends_here = solid.copy()
    ends_here[:-1] &= ~solid[1:] | starts_here[1:]
    ends = np.flatnonzero(ends_here) + 1
    # A polynomial hash of each word from running sums over the bytes of some words at a time.
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        stop = max(i + 1, int(np.searchsorted(ends, starts[i] + SUMMED_BYTES, "right")))
        begin, end = starts[i:stop] - starts[i], ends[i:stop] - starts[i]
        size = max(SUMMED_BYTES, 1 << int(end[-1] - 1).bit_length())
        sums = np.zeros(end[-1] + 1, np.uint64)
        np.cumsum((data[starts[i]:ends[stop - 1]].astype(np.uint64) + np.uint64(1)) * _powers(int(PRIME), size)[:end[-1]],
                  out=sums[1:])
        hashes[i:stop] = mix((sums[end] - sums[begin]) * _powers(int(INVERSE), size)[begin])
        i = stop
    return hashes, np.searchsorted(starts, bounds)


def shingle_bags(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bag of word shingles of each text: text index, 44-bit shingle key, and multiplicity.

    Rows are sorted by text and key. A text with fewer than ``width`` words has
    one shingle of all its words; one without words has none.
    """
    words, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    sums = np.zeros(len(words), np.uint64)
    for k in range(width):
        weight = _powers(int(PRIME) ^ 0xABCDEF12, 64)[k + 1]
        sums[:max(len(words) - k, 0)] += words[k:] * weight
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - np.repeat(offsets[:-1], counts)
    whole = place <= np.repeat(counts, counts) - width
    for i in np.flatnonzero((counts > 0) & (counts < width)):  # these few have no full shingle
        own = words[offsets[i]:offsets[i + 1]]
        sums[offsets[i]] = (own * _powers(int(PRIME) ^ 0xABCDEF12, 64)[1:len(own) + 1]).sum(dtype=np.uint64)
        whole[offsets[i]] = True
    key = np.sort((text[whole].astype(np.uint64) << np.uint64(44)) | (mix(sums[whole]) >> np.uint64(20)))
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.empty(0, np.int64)
    many = np.diff(np.append(first, len(key)))
    return (key[first] >> np.uint64(44)).astype(np.int64), key[first] & np.uint64((1 << 44) - 1), many
