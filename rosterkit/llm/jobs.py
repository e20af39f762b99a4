"""Runnable corpus jobs: each reads its tables from a folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.common import read_table
from rosterkit.llm.language_model import score_documents
from rosterkit.llm.leaks import find_leaks
from rosterkit.llm.near_duplicates import duplicate_classes
from rosterkit.llm.packing import pack_pieces, token_pieces
from rosterkit.llm.phrases import find_phrases
from rosterkit.llm.quality import judge_documents
from rosterkit.llm.secrets import KINDS, join_spans, scan_secrets
from rosterkit.llm.sharding import shard_by_bytes
from rosterkit.llm.urls import filter_urls
from rosterkit.llm.warc import read_archive, write_archive
from rosterkit.llm.whitening import whiten
from rosterkit.llm.wrappers import extract_text
from rosterkit.sources.workspace import run_dir

SITE_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
              ("block", "com/de/")]


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the keep-or-reject verdict of line-first cleaning for every document."""
    judged = judge_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select(F.col("doc_id").cast("long"), *(f"_quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_chars")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their place in sequences of 4096 tokens."""
    pieces = token_pieces(read_table(spark, folder, "documents"), word_tokenizer(), keep_ids=False, remembered=600_000).drop("ids")
    return pack_pieces(pieces)


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 16 nearly equal ones, in document order."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_by_bytes(rows, "size", ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page with each payload stored once, read the archive back and describe its records."""
    archive = run_dir(spark, "web-archive")
    write_archive(read_table(spark, folder, "pages"), archive)
    return read_archive(spark, archive).select(
        "page_id", F.length("payload").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by site rules or else by the URL models."""
    return filter_urls(read_table(spark, folder, "pages"), SITE_RULES)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """All secrets in every document's text, with counts of the known kinds."""
    docs = scan_secrets(read_table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", *map(number, KINDS), F.sha2(join_spans(known), 256).alias("base_sha256"),
                       join_spans(F.col("secrets")).alias("spans"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of equal and near-equal texts it belongs to."""
    return duplicate_classes(read_table(spark, folder, "documents")).select("doc_id", "class_id", "kept")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item whose text it holds."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("text_key")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word frequency and context tree scores; a seventh of the ids is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, folder, "documents"), held_out)


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 phrases whose words belong together most."""
    return find_phrases(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 16 leading principal directions, scaled to unit variance."""
    return whiten(read_table(spark, folder, "embeddings"))
