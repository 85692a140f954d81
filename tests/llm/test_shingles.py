"""What hashing leaves behind."""

import tracemalloc

import pyarrow as pa

from goalline.llm import shingles


def test_hashing_a_large_text_leaves_little_in_memory():
    shingles._powers.cache_clear()
    text = pa.array(["some words " * 300_000])
    tracemalloc.start()
    try:
        shingles.word_hashes(text)
        assert tracemalloc.get_traced_memory()[0] < 4 << 20
    finally:
        tracemalloc.stop()
