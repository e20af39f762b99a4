"""A team's plan does not depend on row order, partitioning or the other teams."""

from __future__ import annotations

from pyspark.sql import functions as F

from rosterkit.config import DEFAULT
from rosterkit.plans.planning import Planner
from rosterkit.sources.tables import load
from tests.conftest import data_dir, rows_of_spark

TEAM_TABLES = ["households", "members", "schedule", "history", "roster_edits"]


def plan_rows(planner):
    return (sorted(rows_of_spark(planner.status), key=repr),
            sorted(rows_of_spark(planner.validation), key=repr),
            sorted(rows_of_spark(planner.eligible), key=repr))


def test_shuffled_rows_and_partitions_give_the_same_plan(spark):
    tables = load(spark, data_dir("odd"))
    shuffled = tables.replaced(**{
        n: getattr(tables, n).repartition(7).orderBy(F.rand(5)) for n in TEAM_TABLES
    })
    assert plan_rows(Planner(tables, DEFAULT)) == plan_rows(Planner(shuffled, DEFAULT))


def test_other_teams_do_not_change_a_team(spark):
    tables = load(spark, data_dir("odd"))
    teams = [r.team_id for r in tables.schedule.select("team_id").distinct().orderBy("team_id").limit(4).collect()]
    alone = tables.replaced(**{n: getattr(tables, n).filter(F.col("team_id").isin(teams)) for n in TEAM_TABLES})
    full = Planner(tables, DEFAULT)
    part = Planner(alone, DEFAULT)
    for df_full, df_part in [(full.status, part.status), (full.eligible, part.eligible),
                             (full.candidates.select("team_id", "parent_id", "prior_count", "tenure_years"),
                              part.candidates.select("team_id", "parent_id", "prior_count", "tenure_years"))]:
        assert sorted(rows_of_spark(df_full.filter(F.col("team_id").isin(teams))), key=repr) == \
            sorted(rows_of_spark(df_part), key=repr)
