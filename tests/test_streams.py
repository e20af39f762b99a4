"""Streams give the batch answer whatever the arrival order, and restarts neither lose nor
double-count a batch."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from rosterkit.operators import edits, history as hist
from rosterkit.sources.tables import read_table
from rosterkit.streaming import streams
from tests.conftest import data_dir, rows_of_spark


def sorted_rows(df):
    return sorted(rows_of_spark(df), key=repr)


def arrive(df, folder, name, part=None):
    """Writes one file into the watched folder: ``{name}-{part}.parquet``, or ``{name}.parquet``."""
    tmp = tempfile.mkdtemp(prefix="rosterkit-arrive-")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    target = f"{name}.parquet" if part is None else f"{name}-{part}.parquet"
    os.replace(os.path.join(tmp, src), os.path.join(folder, target))


def watched_folder(spark, source, tables):
    folder = tempfile.mkdtemp(prefix="rosterkit-watch-")
    for name in tables:
        arrive(read_table(spark, data_dir(source), name), folder, name)
    return folder


def test_running_duty_counts_resume(spark):
    history = read_table(spark, data_dir("odd"), "history")
    first, second = history.randomSplit([0.6, 0.4], seed=11)
    folder = tempfile.mkdtemp(prefix="rosterkit-watch-")
    root = tempfile.mkdtemp(prefix="rosterkit-stream-")
    arrive(first, folder, "history", 1)
    streams.running_duty_counts(spark, folder, root)
    arrive(second, folder, "history", 2)
    result = streams.running_duty_counts(spark, folder, root)
    again = streams.running_duty_counts(spark, folder, root)
    expected = hist.seat_counts(history)
    assert sorted_rows(result) == sorted_rows(again) == sorted_rows(expected)


def test_roster_edits_late_arrivals_do_not_win(spark):
    folder = watched_folder(spark, "odd", ["schedule"])
    root = tempfile.mkdtemp(prefix="rosterkit-stream-")
    all_edits = read_table(spark, data_dir("odd"), "roster_edits")
    seconds = F.unix_seconds("edited_at")
    cutoff = all_edits.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_seconds(edited_at))")).first()[0]
    newer = all_edits.filter(seconds > cutoff)
    older = all_edits.filter(seconds <= cutoff)
    arrive(newer, folder, "roster_edits", 1)
    streams.upsert_roster_edits(spark, folder, root)
    arrive(older, folder, "roster_edits", 2)
    result = streams.upsert_roster_edits(spark, folder, root)
    keys = edits.schedule_keys(read_table(spark, data_dir("odd"), "schedule"))
    expected, _ = edits.merge_edits(edits.empty_roster(keys), all_edits, keys)
    assert sorted_rows(result) == sorted_rows(expected)


def test_an_edit_counts_once_its_event_is_scheduled(spark):
    folder = tempfile.mkdtemp(prefix="rosterkit-watch-")
    root = tempfile.mkdtemp(prefix="rosterkit-stream-")
    schedule = read_table(spark, data_dir("odd"), "schedule")
    all_edits = read_table(spark, data_dir("odd"), "roster_edits")
    arrive(schedule.limit(0), folder, "schedule")
    arrive(all_edits, folder, "roster_edits", 1)
    assert streams.upsert_roster_edits(spark, folder, root).count() == 0
    arrive(schedule, folder, "schedule")
    result = streams.upsert_roster_edits(spark, folder, root)
    keys = edits.schedule_keys(schedule)
    expected, _ = edits.merge_edits(edits.empty_roster(keys), all_edits, keys)
    assert expected.where("duty1 is not null").count() > 0
    assert sorted_rows(result) == sorted_rows(expected)


def test_versions_without_a_commit_are_not_read(spark):
    from rosterkit.streaming.versioned import commit_version, latest_version, read_latest

    root = tempfile.mkdtemp(prefix="rosterkit-versions-")
    first = spark.createDataFrame([(1, "Ash", 2)], streams.SEAT_COUNTS)
    commit_version(first, root, 0)
    # A batch cut short: its rows were written but its commit was not recorded.
    spark.createDataFrame([(1, "Ash", 99)], streams.SEAT_COUNTS).write.mode("overwrite").parquet(f"{root}/v=1")
    assert latest_version(spark, root) == 0
    assert rows_of_spark(read_latest(spark, root, streams.SEAT_COUNTS)) == [(1, "Ash", 2)]
    # The replayed batch rewrites its own version and commits it.
    commit_version(spark.createDataFrame([(1, "Ash", 3)], streams.SEAT_COUNTS), root, 1)
    commit_version(spark.createDataFrame([(1, "Ash", 3)], streams.SEAT_COUNTS), root, 1)
    assert latest_version(spark, root) == 1
    assert rows_of_spark(read_latest(spark, root, streams.SEAT_COUNTS)) == [(1, "Ash", 3)]
    assert rows_of_spark(read_latest(spark, root, streams.SEAT_COUNTS, before=1)) == [(1, "Ash", 2)]


def test_streams_read_tables_of_part_files(spark):
    """A table that is a folder of part files gives the same counts as the batch read."""
    history = read_table(spark, data_dir("odd"), "history")
    folder = tempfile.mkdtemp(prefix="rosterkit-watch-")
    history.repartition(3).write.parquet(os.path.join(folder, "history.parquet"))
    result = streams.running_duty_counts(spark, folder, tempfile.mkdtemp(prefix="rosterkit-stream-"))
    assert sorted_rows(result) == sorted_rows(hist.seat_counts(history))
