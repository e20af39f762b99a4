"""File readers, published documents, the roster export, staging and roster-edit upserts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from rosterkit import jobs
from rosterkit.operators import edits
from rosterkit.sources import sinks
from rosterkit.sources.tables import read_table
from tests.conftest import data_dir, rows_of_spark


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="rosterkit-io-")


def test_published_documents_are_distinct_and_stable(spark):
    schedule = read_table(spark, data_dir("odd"), "schedule")
    path = os.path.join(fresh_dir(), "docs")
    sinks.publish_documents(schedule, path)
    first = sorted(rows_of_spark(sinks.read_documents(spark, path)), key=repr)
    sinks.publish_documents(schedule.union(schedule), path)
    second = sorted(rows_of_spark(sinks.read_documents(spark, path)), key=repr)
    assert first == second == sorted(rows_of_spark(schedule.distinct()), key=repr)
    one = schedule.limit(1)
    sinks.publish_documents(one, path)
    assert rows_of_spark(sinks.read_documents(spark, path)) == rows_of_spark(one)


def test_roster_export_round_trip(spark):
    roster = jobs.roster_from_edits(spark, data_dir("odd"))
    back = sinks.export_roster_csv(roster, os.path.join(fresh_dir(), "roster"))

    def blank(v):
        return None if v == "" else v
    expected = sorted((tuple(blank(v) for v in r) for r in roster.collect()), key=repr)
    assert sorted((tuple(r) for r in back.collect()), key=repr) == expected


def test_stage_keeps_existing_copy(spark):
    staging = fresh_dir()
    first = {r.table_name: r.rows for r in sinks.stage_tables(spark, data_dir("sf0.001"), staging, ["weekdays"]).collect()}
    again = {r.table_name: r.rows for r in sinks.stage_tables(spark, data_dir("odd"), staging, ["weekdays", "households"]).collect()}
    assert first["weekdays"] == again["weekdays"] == 8
    assert again["households"] == read_table(spark, data_dir("odd"), "households").count()


def test_merging_edits_is_idempotent_and_order_free(spark):
    schedule = read_table(spark, data_dir("odd"), "schedule")
    all_edits = read_table(spark, data_dir("odd"), "roster_edits")
    keys = edits.schedule_keys(schedule)
    once, rejected = edits.merge_edits(edits.empty_roster(keys), all_edits, keys)
    early, late = all_edits.randomSplit([0.5, 0.5], seed=3)
    step, _ = edits.merge_edits(edits.empty_roster(keys), late, keys)
    step, _ = edits.merge_edits(step, early, keys)
    twice, _ = edits.merge_edits(once, all_edits, keys)
    a = sorted(rows_of_spark(once), key=repr)
    assert a == sorted(rows_of_spark(step), key=repr) == sorted(rows_of_spark(twice), key=repr)
    assert once.count() == keys.count()
    assert rejected.join(keys, ["team_id", "event_id"], "left_semi").count() == 0


def test_roster_export_keeps_line_feeds_in_names(spark):
    # Made-up name.
    roster = jobs.roster_from_edits(spark, data_dir("odd")).limit(1).withColumn("duty1", F.lit("Fir\nOak"))
    back = sinks.export_roster_csv(roster, os.path.join(fresh_dir(), "roster"))
    assert [r.duty1 for r in back.collect()] == ["Fir\nOak"]


def test_published_documents_write_null_fields(spark):
    import json

    schedule = read_table(spark, data_dir("odd"), "schedule")
    with_null = schedule.filter(F.col("time_range").isNull())
    assert with_null.count() > 0
    path = os.path.join(fresh_dir(), "docs")
    sinks.publish_documents(with_null, path)
    docs = [json.loads(r.value) for r in spark.read.text(path).collect()]
    assert docs and all("time_range" in d and d["time_range"] is None for d in docs)
    assert all(len(d) == len(schedule.columns) + 1 for d in docs)
