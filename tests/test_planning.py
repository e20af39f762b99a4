"""The planning job's outputs obey the assignment rules and agree with each other."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from rosterkit import jobs
from rosterkit.config import DEFAULT
from rosterkit.functions.days import day_mask
from rosterkit.operators import assign, report
from rosterkit.plans.planning import EMPTY, INVALID, Planner
from rosterkit.sources.tables import load
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def planner(request, spark):
    return Planner(load(spark, data_dir(request.param)), DEFAULT)


def test_one_status_per_scheduled_team(planner):
    status = planner.status.toPandas()
    teams = {r[0] for r in planner.t.schedule.select("team_id").distinct().collect()}
    assert set(status.team_id) == teams and len(status) == len(teams)
    invalid = {r[0] for r in planner.validation.select("team_id").collect()}
    assert set(status[status.status == INVALID].team_id) == invalid
    with_events = {r[0] for r in planner.event_ids.select("team_id").collect()}
    assert set(status[status.status == EMPTY].team_id) == teams - invalid - with_events
    assert status[status.status != assign.OPTIMAL].max_load.isna().all()
    assert status[status.status == assign.OPTIMAL].max_load.notna().all()


def test_assignments_follow_rules(planner):
    status = {r.team_id: r for r in planner.status.collect()}
    seats = planner.assigned.toPandas()
    eligible = {tuple(r) for r in planner.eligible.select("team_id", "event_id", "parent_id").collect()}
    cands = {(r.team_id, r.parent_id): r for r in planner.candidates.collect()}
    events = {}
    for r in planner.event_ids.collect():
        events.setdefault(r.team_id, set()).add(r.event_id)
    assert set(seats.team_id) <= {t for t, s in status.items() if s.status == assign.OPTIMAL}
    for team, rows in seats.groupby("team_id"):
        per_event = rows.groupby("event_id").parent_id.apply(list)
        assert set(per_event.index) == events[team]
        for event, pair in per_event.items():
            assert len(set(pair)) == 2
            assert all((team, event, h) in eligible for h in pair)
            assert sum(cands[(team, h)].tenure_years for h in pair) >= 1
        load = rows.parent_id.value_counts()
        assert load.max() <= DEFAULT.period_cap
        team_cands = [c for (t, _), c in cands.items() if t == team]
        top = max(c.prior_count + int(load.get(c.parent_id, 0)) for c in team_cands)
        assert top == status[team].max_load
        assert status[team].max_load >= max(c.prior_count for c in team_cands)


def test_reports_agree_with_assignment(planner):
    t = planner.totals.toPandas()
    s = {r.team_id: r.max_load for r in planner.status.collect()}
    extremes = {r.team_id: r for r in report.load_extremes(planner.totals).collect()}
    n_events = planner.event_ids.groupBy("team_id").count().toPandas().set_index("team_id")["count"]
    for team, rows in t.groupby("team_id"):
        assert rows.total.max() == s[team] == extremes[team].max_load
        assert rows.total.min() == extremes[team].min_load
        assert set(rows.assigned) <= {0, 1, 2}
        assert rows.assigned.sum() == 2 * n_events[team]
    r = planner.load_report.toPandas()
    for team, rows in r.groupby("team_id"):
        assert set(rows.delta) <= {0, 1, 2}
        assert rows.delta.sum() == 2 * n_events[team]


def test_roster_rows_and_seats(spark, planner):
    roster = planner.roster.toPandas()
    shown = planner.status.filter(F.col("status").isin(assign.OPTIMAL, EMPTY)).select("team_id")
    expected = planner.t.schedule.join(shown, "team_id", "left_semi").count()
    assert len(roster) == expected
    seats = planner.seats.toPandas().set_index(["team_id", "event_id"])
    for row in roster.itertuples():
        key = (row.team_id, row.event_id)
        if key in seats.index:
            assert (row.duty1, row.duty2) == tuple(seats.loc[key, ["duty1", "duty2"]])
        else:
            assert (row.duty1, row.duty2) == ("-", "-")


def test_plan_roster_job_writes_its_tables(spark):
    roster = jobs.plan_roster(spark, data_dir("sf0.001"))
    assert roster.columns == ["team_id", "event_id", "month", "day", "day_name", "start_time", "end_time",
                              "duration", "place", "m_cat", "f_cat", "duty1", "duty2"]
    assert roster.count() > 0


def test_roster_changes_compare_pairs_as_sets(spark):
    # Made-up pairs: the same pair with seats swapped is no change; a missing edit is.
    ids = spark.createDataFrame([(1, 1), (1, 2), (1, 3)], "team_id long, event_id long")
    planned = spark.createDataFrame([(1, 1, "Ash", "Elm"), (1, 2, "Fir", "Oak"), (1, 3, "Yew", "Box")],
                                    "team_id long, event_id long, duty1 string, duty2 string")
    edited = spark.createDataFrame([(1, 1, "Elm", "Ash"), (1, 2, "Fir", "Pine")],
                                   "team_id long, event_id long, duty1 string, duty2 string")
    got = {r.event_id: r for r in report.roster_changes(ids, planned, edited).collect()}
    assert not got[1].changed and got[2].changed and got[3].changed
    assert (got[3].edited1, got[3].edited2) == ("-", "-")


def test_households_by_load_orders_each_team(spark):
    rows = [(1, 10, 3), (1, 11, 5), (1, 12, 3), (2, 20, 0)]
    df = spark.createDataFrame(rows, "team_id long, parent_id long, this_count long")
    got = {r.parent_id: r.pos for r in report.households_by_load(df, "this_count", descending=True).collect()}
    assert got == {11: 1, 10: 2, 12: 3, 20: 1}


def test_append_rosters_keeps_every_row(spark):
    a = spark.createDataFrame([(1, 1, "Ash", "Elm")], "team_id long, event_id long, duty1 string, duty2 string")
    b = spark.createDataFrame([("Fir", "Oak", 2, 1), ("Fir", "Oak", 2, 1)], "duty1 string, duty2 string, team_id long, event_id long")
    out = report.append_rosters(a, b)
    assert out.columns == a.columns and out.count() == 3


def test_day_mask_of_an_overlong_number_is_null(spark):
    rows = spark.createDataFrame([("5,99999999999999999999",), ("005, 1",)], "d string").select(day_mask(F.col("d"))).collect()
    assert [r[0] for r in rows] == [None, 34]
