"""The operators applied to the tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.llm import (bpe, exact_dedup, language_id, line_dedup, near_dedup, packing, quality_rules,
                          ranked_bpe, url_reputation)
from goalline.llm.url_reputation import UrlRule

URL_RULES = (UrlRule("net/", "block"), UrlRule("example.net/en/", "allow"),
             UrlRule("example.com/de/", "block"), UrlRule("org/fr/", "allow"))


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def judge_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page's url by rule, else by the reputation of its host."""
    pages = _table(spark, sf_dir, "pages")
    reputation = url_reputation.host_reputation(url_reputation.page_outcomes(pages))
    judged = url_reputation.judge_urls(pages.select("page_id", "url"), reputation, URL_RULES)
    return judged.select("row.page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_low")


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the document that stands for all copies of its text."""
    return exact_dedup.copy_groups(_table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics and the quality verdict for every document."""
    docs = _table(spark, sf_dir, "documents")
    rules = quality_rules.learn_from_labels(docs, _table(spark, sf_dir, "labels"))
    return quality_rules.judge(docs.select("doc_id", "text"), rules).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "reason")


def near_copy_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its class of near-duplicates and whether it is the one to keep."""
    return near_dedup.near_duplicate_classes(_table(spark, sf_dir, "documents"))


def pack_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2,048 tokens; one row per piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(_table(spark, sf_dir, "documents"), tokenizer)
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode it again, and fingerprint both results."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = bpe.encode_and_decode(_table(spark, sf_dir, "documents"), vocabulary)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def ranked_token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with the ranked vocabulary, decode it again, and fingerprint both results."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = ranked_bpe.encode_and_decode(_table(spark, sf_dir, "documents"), ranks)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document with a model that a third of them had no part in."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(docs.where(~held_out))
    return language_id.predict(docs.select("doc_id", "text"), model).select(
        "row.doc_id", F.crc32(F.col("row.doc_id").cast("string")).alias("crc"), "lang_pred", "score").select(
        "doc_id", (F.col("crc") % 3 == 1).alias("held_out"), "lang_pred", "score")


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that resemble a line of an earlier document or its own."""
    return line_dedup.remove_repeated_lines(_table(spark, sf_dir, "documents"))
