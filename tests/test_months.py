"""Months planned from announcements, replayed, closed, and planned under other cutoffs or strict rules."""

from __future__ import annotations

import collections
import dataclasses
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rosterkit import jobs
from rosterkit.config import DEFAULT
from rosterkit.operators import assign, closing, edits
from rosterkit.plans import planning
from rosterkit.plans.planning import Planner
from rosterkit.sources.schemas import ddl, HISTORY, ROSTER_EDITS, SCHEDULE
from rosterkit.sources.tables import load
from tests.conftest import data_dir


def same_rows(a, b) -> bool:
    return a.columns == b.columns and collections.Counter(map(tuple, a.collect())) == collections.Counter(map(tuple, b.collect()))


@pytest.fixture(scope="module")
def tables(spark):
    return load(spark, data_dir("sf0.001"))


def test_least_cutoff_equals_trying_every_cutoff():
    rng = random.Random(3)
    outcomes = collections.Counter()
    for _ in range(300):
        prior = {h: rng.randint(0, 9) for h in range(rng.randint(1, 9))}
        tenure = {h: rng.choice([-1, 0, 0, 1, 3]) for h in prior}
        events = list(range(rng.randint(1, 4)))
        eligible = {e: [h for h in prior if rng.random() < 0.6] for e in events}
        barred = rng.choice([None, None, 7])
        expected = None
        for cutoff in range(3, 10 if barred is None else barred):
            inside = {h: p for h, p in prior.items() if p <= cutoff}
            status, load, _ = assign.solve_team(events, {e: [h for h in hs if h in inside] for e, hs in eligible.items()}, inside, tenure)
            if status == assign.OPTIMAL:
                expected = cutoff, len(inside), load
                break
        assert assign.least_cutoff(events, eligible, prior, tenure, barred, first=3) == expected
        outcomes[expected and min(expected[0], 4)] += 1
    assert min(outcomes[None], outcomes[3], outcomes[4]) > 20


def test_chosen_cutoffs_agree_with_the_usual_plan(spark):
    folder = data_dir("sf0.001")
    chosen = {r.team_id: r for r in jobs.cutoff_choice(spark, folder).collect()}
    usual = {r.team_id: r for r in jobs.roster_status(spark, folder).collect()}
    assert chosen.keys() == usual.keys()
    for team, r in usual.items():
        assert (chosen[team].cutoff == 8) == (r.status == "Optimal")
        assert r.status != "Optimal" or chosen[team].max_load == r.max_load
    later = next(r for r in chosen.values() if (r.cutoff or 0) > 8)
    for cutoff, status in ((later.cutoff, "Optimal"), (later.cutoff - 1, "Infeasible")):
        tried = jobs.roster_status(spark, folder, dataclasses.replace(DEFAULT, cutoff=cutoff)).where(F.col("team_id") == later.team_id).first()
        assert tried.status == status and (status == "Infeasible" or tried.max_load == later.max_load)


def test_strict_planning_names_the_first_bad_team(spark, tables):
    first = Planner(tables).validation.orderBy("team_id", "reason").first()
    with pytest.raises(planning.InvalidInput, match=f"team {first.team_id} .*{first.reason}"):
        jobs.plan_strictly(spark, data_dir("sf0.001"))


def test_closing_again_replaces_what_closing_added(spark):
    # Made-up rows: a repeated past row, a repeated schedule row, an unserved event and a later edit.
    history = spark.createDataFrame([(1, 2024, 12, 7, "土", "9:00~11:00", "x", "-", "Hall", "Ash", None, "")] * 2, ddl(HISTORY))
    slot = lambda event, day: (1, event, 2025, 1, day, "土", "9:00~11:00", "Hall", 1, "x", None, *[0] * 18)
    schedule = spark.createDataFrame([slot(1, 4), slot(1, 4), slot(2, 11), slot(3, 18)], ddl(SCHEDULE))
    at = lambda day: dt.datetime(2025, 1, day)
    first = [(1, 1, "Ash", "-", at(1)), (1, 2, "-", None, at(1)), (1, 9, "Elm", "Fir", at(1))]
    later = [(1, 1, "Oak", "Yew ", at(2)), (1, 3, None, "Elm", at(2))]
    edited = lambda rows: spark.createDataFrame(rows, ddl(ROSTER_EDITS))
    once = closing.close_month(history, schedule, edited(first))
    assert once.count() == 4 and same_rows(closing.close_month(once, schedule, edited(first)), once)
    whole = closing.close_month(history, schedule, edited(first + later))
    assert same_rows(closing.close_month(once, schedule, edited(first + later)), whole)
    added = sorted((r.day, r.duty1, r.duty2, r.note) for r in whole.where("closed_month = 202501").collect())
    assert added == [(4, "Oak", "Yew ", None), (4, "Oak", "Yew ", None), (18, "-", "Elm", None)]


def test_announced_and_recorded_seats_are_compared_by_count(spark):
    # Made-up seats: swapped seats agree, a repeated row shows, and a changed name shows twice.
    row = lambda day, a, b: (1, 2024, 5, day, "土", None, None, None, None, a, b, None)
    frame = lambda rows: spark.createDataFrame(rows, ddl(HISTORY))
    found = closing.reconcile_history(frame([row(1, "Ash", "Elm"), row(2, "Fir", "-"), row(3, "Oak", "Yew")]),
                                      frame([row(1, "Elm", "Ash"), row(2, "Fir", None), row(2, "Fir", ""), row(3, "Oak", "Box")]))
    assert sorted((r.day, r.name, r.announced, r.recorded) for r in found.collect()) == [
        (2, "Fir", 1, 2), (3, "Box", 0, 1), (3, "Yew", 1, 0)]


def test_audits_find_what_a_made_up_roster_breaks(spark):
    key = "team_id long, event_id long"
    held = [(1, 1, 10), (1, 1, 11), (1, 2, 10), (1, 2, 10), (1, 3, 10), (1, 3, None)]
    seats = spark.createDataFrame([(t, e, 1 + k % 2, h) for k, (t, e, h) in enumerate(held)], f"{key}, seat int, parent_id long")
    ids = spark.createDataFrame([(1, e) for e in (1, 2, 3, 4)], key)
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(edits.audit_headcount(seats, ids)) == [(1, 2, 1), (1, 3, 1), (1, 4, 0)]
    assert rows(edits.audit_period_cap(seats)) == [(1, 10, 3)]
    events = spark.createDataFrame([(1, 1, 2025, 1, 4), (1, 2, 2025, 1, 4), (1, 3, 2025, 1, 5)], f"{key}, year int, month int, day int")
    assert rows(edits.audit_same_day(seats, events)) == [(1, 10, dt.date(2025, 1, 4), 2)]
