"""A content-addressed web archive: payloads stored once, record headers kept apart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archive(pages: DataFrame, folder: str, captured_at: dt.datetime | None = None,
                  min_revisit_bytes: int = 100) -> None:
    """Write ``pages`` (page_id, url, html) as two tables: ``payloads`` with each distinct payload
    under its SHA-256 digest, and ``headers`` with the exact header of every record.

    Of records with equal payloads of at least ``min_revisit_bytes`` bytes, that with the
    smallest page_id is the response and the others revisit it.  Smaller payloads always give
    responses.  A null html is an empty payload and a null url has no target line.  Rows that
    repeat the smallest page_id are responses too.  Line breaks in a url are percent-encoded.
    """
    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    # One row per task and digest reaches the shuffle, however many pages share a payload.
    rows.groupBy("digest").agg(
        F.min("page_id").alias("first_page"), F.first("payload").alias("payload")
    ).write.parquet(os.path.join(folder, "payloads"))

    stored = pages.sparkSession.read.parquet(os.path.join(folder, "payloads")).select("digest", "first_page")
    stamp = (captured_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisit = (F.col("size") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {stamp}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first_page").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("size")).cast("string")),
    ]
    rows.select("page_id", "url", "digest", F.length("payload").alias("size")).join(stored, "digest").select(
        F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n")).alias("header"), "digest"
    ).write.parquet(os.path.join(folder, "headers"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive with its full payload: page_id, record_type, refers_to, url,
    digest, header, payload.

    Fields are parsed from the stored header.  A payload whose bytes no longer have the digest it
    is stored under stops the job.
    """
    digest = F.sha2("payload", 256)
    payloads = spark.read.parquet(os.path.join(folder, "payloads")).select(
        F.when(digest == F.col("digest"), digest).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))).alias("digest"), "payload")
    field = lambda pattern: F.nullif(F.regexp_extract("header", pattern, 1), F.lit(""))
    return spark.read.parquet(os.path.join(folder, "headers")).join(payloads, "digest").select(
        field(r"\r\nWARC-Record-ID: <urn:page:(-?\d*)>").cast("long").alias("page_id"),
        field(r"\r\nWARC-Type: (\w+)").alias("record_type"),
        field(r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>").cast("long").alias("refers_to"),
        field(r"\r\nWARC-Target-URI: ([^\r]*)").alias("url"), "digest", "header", "payload")


def export_warc(records: DataFrame, folder: str) -> None:
    """Write records of :func:`read_archive` as plain WARC files, one per task; revisits have no body."""
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    records.select(F.concat(F.col("header").cast("binary"), body).cast("string").alias("record")).write.option(
        "lineSep", "\r\n\r\n").text(folder)
