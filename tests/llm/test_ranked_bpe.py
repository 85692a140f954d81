"""Token ids from ranks against the library that defines them. All texts are made up."""

import base64
import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from goalline.llm import ranked_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = ["", "a", "<|endoftext|> don't I'LL", " \n\n x  y\t\tz  ", "a" * 5000, "ab" * 4000, "日本語 текст 😀😀", "\x1c\x85 ​ x",
         " ".join(map(chr, range(1, 0x2100))), "unbelievablyuncommonword " * 3]


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_ids_and_decoded_bytes(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [(i, t, "x") for i, t in enumerate([None, *TEXTS, TEXTS[4]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    got = {r.doc_id: r for r in ranked_bpe.encode_and_decode(docs, path).collect()}
    for i, text, _ in rows:
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == library.encode_ordinary(text or ""), i
        assert bytes(got[i].decoded) == (text or "").encode()
    assert ranked_bpe.encode_and_decode(docs.limit(0), path).count() == 0


def test_perfect_hash_fills_every_place():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 63, 20_000, dtype=np.uint64))
    found = ranked_bpe.PerfectHash(keys)
    assert np.array_equal(np.sort(found.places(keys)), np.arange(len(keys)))
    assert np.array_equal(found.order[found.places(keys)], np.arange(len(keys)))


def test_runs_that_are_no_tokens():
    vocabulary = ranked_bpe.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    runs = [b"the", b"thezz", b"q" * 4000]
    found = vocabulary.whole_tokens(np.frombuffer(b"".join(runs), np.uint8), np.cumsum([0, *map(len, runs)]))
    assert found.tolist() == [vocabulary.ranks[b"the"], -1, -1]
    assert vocabulary.encode(pa.array([], pa.string()))[0].size == 0
