"""Hot names and hot teams spread over tasks without help from adaptive execution."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from rosterkit.operators import history as hist
from rosterkit.sources.schemas import HISTORY
from tests.conftest import rows_of_spark


@pytest.fixture
def plain_shuffles(spark):
    """Shuffled joins only, planned once."""
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def slots(spark, names):
    """Made-up history rows of team 1, one per pair of names."""
    rows = [(1, 2024, 5, i % 28 + 1, "土", f"{i}", "-", "-", "gym", a, b, None) for i, (a, b) in enumerate(names)]
    return spark.createDataFrame(rows, HISTORY)


def test_a_name_with_half_of_all_rows_uses_several_tasks(spark, plain_shuffles):
    names = [("Ash", "-") if i % 2 else (f"Elm{i % 5}", None) for i in range(2000)]
    history = slots(spark, names)
    households = spark.createDataFrame([(1, 7, "Ash"), (1, 8, "Elm0"), (1, 9, "Elm0"), (2, 5, "Ash")],
                                       "team_id long, parent_id long, parent_name string")
    found = hist.history_with_ids(history, households)
    per_task = found.where("duty1 = 'Ash'").groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) >= 4
    assert max(r["count"] for r in per_task) <= 500
    ids = collections.Counter(rows_of_spark(found.select("duty1", "duty1_id", "duty2_id")))
    assert ids["Ash", 7, None] == 1000
    assert ids["Elm0", 8, None] == ids["Elm0", 9, None] == 200
    assert ids["Elm1", None, None] == 200


def test_numbering_reads_the_history_once(spark, plain_shuffles, tmp_path):
    slots(spark, [("Ash", "Elm")] * 40).write.parquet(str(tmp_path / "history"))
    numbered = hist.duties_by_date(spark.read.schema(HISTORY).parquet(str(tmp_path / "history")))
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
    assert sorted(r.pos for r in numbered.collect()) == list(range(1, 81))


def test_seats_without_a_date_are_numbered_first(spark):
    rows = slots(spark, [("Ash", "Elm")] * 3).withColumn("year", F.when(F.col("day") == 2, F.col("year")))
    numbered = hist.duties_by_date(rows).collect()
    assert sorted(r.pos for r in numbered) == [1, 2, 3, 4, 5, 6]
    assert {r.pos for r in numbered if r.year is None} == {1, 2, 3, 4}
