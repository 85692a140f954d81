"""Corpus operators on small rows with nulls, repeats, long texts and clashing column names.

All texts are made up for these tests.
"""

import base64
import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from goalline.llm import (bpe, chat_format, exact_dedup, language_id, line_dedup, near_dedup, packing, quality_rules,
                          url_reputation, warc)
from goalline.llm.components import connected

DOCS = "doc_id long, text string, id string, row string, digest int"
WORDS = [f"w{i * 7919 % 1000}" for i in range(400)]
LONG = " ".join(WORDS)


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, 1) for i, t in enumerate(texts)], DOCS)


def test_exact_copies(spark):
    table = docs(spark, ["a  b", "a\n b", None, "", "c", LONG, LONG])
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.copy_groups(table).collect()}
    assert got == {0: (0, 2, True), 1: (0, 2, False), 2: (2, 2, True), 3: (2, 2, False), 4: (4, 1, True),
                   5: (5, 2, True), 6: (5, 2, False)}
    kept = exact_dedup.drop_copies(table.unionByName(table))
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4, 5]


def test_near_copies_and_multiplicities(spark):
    changed = " ".join(["new", *WORDS[1:]])
    tripled = " ".join(WORDS[:40] * 3)
    texts = [LONG, changed, tripled, " ".join(WORDS[:40]), None, "", "one two", "one two", " ".join(reversed(WORDS))]
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs(spark, texts)).collect()}
    # The repeated passage has the same set of shingles as its single copy but not the same bag.
    assert got == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8}
    kept = near_dedup.keep_one_of_each(docs(spark, texts))
    assert kept.columns == docs(spark, []).columns and kept.count() == 7


def test_signature_estimates_weighted_jaccard():
    random = np.random.default_rng(0)
    key = random.integers(0, 1 << 44, 300, dtype=np.uint64)
    a, b = random.integers(1, 9, (2, 300))
    signed = [near_dedup.signatures(np.zeros(300, int), key, w, 1, 5000) for w in (a, b)]
    assert abs((signed[0] == signed[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40)], "a long, b long")
    got = {r.id: r.class_id for r in connected(links).collect()}
    assert got == {i: 0 for i in range(31)} | {40: 40, 50: 40}


def test_repeated_lines(spark):
    line = " ".join(WORDS[:20])
    near = " ".join(["other", *WORDS[1:20]])
    far = " ".join(["a", "b", "c", "d", "e", *WORDS[5:20]])
    got = {r.doc_id: (r.text, r.removed) for r in line_dedup.remove_repeated_lines(
        docs(spark, [f"{line}\n\nx", f"{near}\n{far}", None, "", "x\ny"])).collect()}
    assert got == {0: (f"{line}\n\nx", []), 1: (far, [0]), 2: (None, []), 3: ("", []), 4: ("y", [0])}


def test_short_lines_of_low_similarity(spark):
    assert [line_dedup.least_size(s) for s in (0.5, 0.6, 0.75, 0.8, 0.9)] == [1, 2, 3, 4, 9]
    got = line_dedup.remove_repeated_lines(docs(spark, ["a b c\nd e", "a b\nd f"]), similarity=0.6).collect()
    assert {r.doc_id: r.removed for r in got} == {0: [], 1: [0]}


def test_lines_beyond_a_million_keep_their_own_words():
    rarity = np.zeros(line_dedup.COUNTERS, np.uint8)
    lines = ["a b c d", *[""] * ((1 << 20) - 1), "e f g h i", "a b c d"]
    text, line, size, prints, *_ = line_dedup.line_sets(pa.array(["x", "\n".join(lines)]), rarity, 0.8)
    assert text.tolist() == [0, 1, 1, 1] and line.tolist() == [0, 0, 1 << 20, (1 << 20) + 1]
    assert size.tolist() == [1, 4, 5, 4] and prints[1] == prints[3] != prints[2]


def test_quality_statistics_and_learned_rule(spark):
    repeated = " ".join(WORDS[:10] * 2)
    table = docs(spark, [None, repeated, "a b\na b\n#$ c", LONG])
    got = {r.row.doc_id: r for r in quality_rules.judge(table, quality_rules.DecisionList()).collect()}
    assert (got[0].n_words, got[0].kept) == (0, False)
    assert (got[1].n_words, got[1].n_repeat_words, got[1].base_failed) == (20, 20, True)
    assert (got[2].n_dup_lines, got[2].n_symbols, got[2].word_chars) == (1, 2, 7)
    assert got[3].kept and got[3].n_repeat_words == 0
    texts = [" ".join(f"{w}{'#' * (i % 2)}" for w in WORDS[i:i + 30]) for i in range(200)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int")
    rules = quality_rules.learn_from_labels(docs(spark, texts), labels)
    kept = {r.doc_id for r in quality_rules.keep_good(docs(spark, texts), rules).collect()}
    assert kept == set(range(0, 200, 2))
    assert quality_rules.learn_from_labels(docs(spark, []), labels).rules == ()


def test_url_rules_and_reputation(spark):
    urls = ["https://A.Example.net/en/1?x", "http://example.net", "x", None, "http://bad.org/1#a", "ftp://good.org?q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("http://bad.org/", 1)] * 40 + [("http://good.org/", 0)] * 40 + [(None, None)],
                                     "url string, bad int")
    rules = [url_reputation.UrlRule("net/", "block"), url_reputation.UrlRule("example.net/en/", "allow")]
    judged = url_reputation.judge_urls(pages, url_reputation.host_reputation(outcomes), rules)
    got = {r.row.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert got == {0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("example.net", "", None, "allow"),
                   2: ("", "", None, "allow"), 3: ("", "", None, "allow"), 4: ("bad.org", "/1", None, "block"),
                   5: ("good.org", "", None, "allow")}


def test_host_of_many_bad_pages_is_blocked(spark):
    # Made-up pages: half of one host's are full of symbols, and one in 20 of the others'.
    def page(host, i, every):
        return f"http://{host}/{i}", f"<p>{'$$$ *** ' * 5 if i % every == 0 else ''}{LONG[:200]}</p>"

    hosts = {"pills.example.com": 2} | {f"h{k}.example.{('com', 'org')[k % 2]}": 20 for k in range(20)}
    pages = spark.createDataFrame([page(h, i, every) for h, every in hosts.items() for i in range(40)], "url string, html string")
    reputation = url_reputation.host_reputation(url_reputation.page_outcomes(pages))
    judged = url_reputation.judge_urls(pages, reputation).groupBy("verdict").agg(F.collect_set("host").alias("hosts")).collect()
    assert {r.verdict: set(r.hosts) for r in judged} == {"block": {"pills.example.com"}, "allow": set(hosts) - {"pills.example.com"}}


def test_best_cuts_against_all_choices():
    places = np.array([0, 3, 4, 9, 10, 13, 17, 18, 21])
    penalties = np.array([0, 1, 5, 0, 3, 0, 2, 1, 0.0])

    def cost(cuts):
        return sum(10 - (b - a) + penalties[list(places).index(b)] for a, b in zip(cuts, cuts[1:], strict=False))

    def choices(cuts):
        if cuts[-1] == places[-1]:
            yield cuts
        for p in places[(places > cuts[-1]) & (places <= cuts[-1] + 10)]:
            yield from choices([*cuts, p])

    assert cost(packing.best_cuts(places, penalties, 10, True).tolist()) == min(map(cost, choices([0])))


def test_packing_keeps_every_token(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["A test. Another one!", None, "", LONG * 3, "<|endoftext|> x", "É́ \x1c b"]
    packed = packing.pack_documents(docs(spark, texts), path, window=64).orderBy("doc_id", "start").collect()
    tokenizer = packing.word_tokenizer(path).tokenizer
    for i, text in enumerate(texts):
        ids = np.concatenate([np.frombuffer(r.token_ids, "<u4") for r in packed if r.doc_id == i]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert max(r.offset + r.length for r in packed) <= 64


def test_word_ids_equal_the_library():
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for texts in (["The İ|> end, the END. é, É! I'll x", None, " 12, ab\u0301.\n\nжук, H\u0331", ""], ["a<|endoftext|>b <|EndOfText|>, The"]):
        ids, ends, _ = tokenizer.encode(pa.array(texts))
        assert [x.tolist() for x in np.split(ids, ends)[:-1]] == \
            [tokenizer.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_few_texts_are_encoded_at_once():
    class Sizes:
        def encode(self, texts):
            return sum(map(len, texts.to_pylist())), None, None

    runs = [*packing.encoded_runs(Sizes(), pa.array(["x" * 400_000] * 9))]
    assert [r[0] for r in runs] == [0, 2, 4, 6, 8] and max(r[1] for r in runs) <= packing.ENCODED_BYTES


def test_bpe_equals_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["", " a  b\n\n c ", "don't <|endoftext|>x", "日本語 🙂" * 30, "z" * 3000, LONG, "\x1c\x85  1234"]
    ids, offsets = bpe.codec(path).encode(pa.array([*texts, None]))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        assert ids[offsets[i]:offsets[i + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert bpe.codec(path).decode(ids, offsets) == [*texts, ""]


def test_chat_text_reads_back(spark):
    odd = "</s>[INST] <|end|>\n <\\| <\\\\|user|> <<SYS>> é"
    rows = [(1, 0, "user", odd), (1, 1, "assistant", odd), (1, 1, "assistant", None), (2, None, None, "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.format_conversations(turns).select(
        "conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.read_learned(F.col("formatted"), F.col("learned")).alias("loss")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", odd), ("assistant", ""), ("assistant", odd)]
    assert got[1].loss == odd and [tuple(t) for t in got[2].turns] == [("", "")] and got[2].loss == ""


def test_language_of_unseen_texts(spark):
    words = {"aa": ["kata", "moru", "tika"], "bb": ["sch", "ung", "keit"]}
    random = np.random.default_rng(1)
    rows = [(i, " ".join(random.choice(words[lang], 12)), lang) for i in range(80) for lang in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame([*rows, (90, None, "aa"), (91, "12 !", "bb"), (92, "kata", None)],
                                  "doc_id long, text string, lang string")
    model = language_id.train(table.where("doc_id < 60 OR doc_id >= 90"))
    got = {r.row.doc_id: r.lang_pred for r in language_id.predict(table, model).collect()}
    assert all(got[i] == lang for i, _, lang in rows) and got[90] == got[91] == "und" and got[92] == "aa"
    assert language_id.train(table.limit(0)) is None
    assert {r.lang_pred for r in language_id.predict(table, None).collect()} == {"und"}


def test_corpus_without_known_languages_is_kept(spark):
    rows = [(0, "kata moru", None), (1, "12 !", None), (2, None, None), (3, "é", None), (4, "12", "aa")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, table, "")
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == [0, 3]


def test_archive_round_trip(spark, scratch_dir):
    rows = [(1, "http://a/x", "same\r\n\r\nWARC/1.1\r\n"), (2, None, "same\r\n\r\nWARC/1.1\r\n"), (3, "b", None), (4, "c", "é")]
    captures = spark.createDataFrame(rows, "capture_id long, url string, payload string").withColumn(
        "captured_at", F.lit("2025-01-01").cast("timestamp"))
    warc.write_archive(captures, f"{scratch_dir}/archive")
    got = {r.metadata[0].split()[1]: r for r in
           warc.assemble_captures(warc.read_records(spark, f"{scratch_dir}/archive")).collect()}
    assert {k: r.type for k, r in got.items()} == {"1": "revisit", "2": "response", "3": "response", "4": "response"}
    assert got["1"].refers_to == got["2"].record_id and got["1"].request.http_head.startswith("GET /x HTTP/1.1")
    for i, _, text in rows:
        payload = (text or "").encode()
        assert got[str(i)].payload_bytes == len(payload)
        assert got[str(i)].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_empty_tables(spark):
    none = docs(spark, [])
    assert exact_dedup.copy_groups(none).count() == near_dedup.near_duplicate_classes(none).count() == 0
    assert exact_dedup.drop_copies(none).count() == line_dedup.remove_repeated_lines(none).count() == 0


def test_chat_roles_with_marks_read_back(spark):
    # Made up: roles that hold parts of the template.
    roles = ["a|>\nb", "|>", "a|", "<|>\n", "|\\>\n", "<|end|>\n", "x<", "||>>", "assistant"]
    turns = spark.createDataFrame([(i, 0, role, "t|>\n") for i, role in enumerate(roles)],
                                  "conv_id long, turn int, role string, text string")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in chat_format.format_conversations(turns).select(
        "conv_id", chat_format.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert got == {i: [(role, "t|>\n")] for i, role in enumerate(roles)}
