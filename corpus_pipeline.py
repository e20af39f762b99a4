"""Prepares a corpus for training: cleans, removes near-duplicates and benchmark leaks, redacts
secrets, and packs what is left into sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterkit.llm.common import read_table
from rosterkit.llm.jobs import word_tokenizer
from rosterkit.llm.leaks import drop_leaking_documents
from rosterkit.llm.near_duplicates import drop_near_duplicates
from rosterkit.llm.packing import pack_pieces, token_pieces
from rosterkit.llm.quality import clean_documents
from rosterkit.llm.secrets import redact_secrets
from rosterkit.sources.workspace import write_once


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop bad lines, and documents that fail or lose too much."""
    return clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal or near-equal texts."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return drop_leaking_documents(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 4096 tokens."""
    # Python workers keep the words they remember, so many would take memory from later stages and runs.
    return pack_pieces(token_pieces(docs, word_tokenizer(), keep_ids=False, remembered=50_000).drop("ids"))


STAGES = [
    ("quality rules", clean),
    ("near-duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("secret scan", redact),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = write_once(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
