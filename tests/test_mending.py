"""Partial and mended rosters fill the most seats with the fewest changes, and keep every rule."""

from __future__ import annotations

import collections
import itertools
import random

import pytest

from rosterkit import jobs
from rosterkit.operators.mending import fullest_roster
from tests.conftest import data_dir


def lawful(duty, tenure):
    return len(duty) < 2 or tenure[duty[0]] + tenure[duty[1]] >= 1


def best_by_enumeration(events, eligible, tenure, kept, cap=2):
    """(most seats filled, fewest placements not kept) over every lawful roster."""
    options = [[d for n in (0, 1, 2) for d in itertools.combinations(eligible[e], n) if lawful(d, tenure)]
               for e in events]
    best = (-1, 0)
    for pick in itertools.product(*options):
        held = [(e, h) for e, duty in zip(events, pick) for h in duty]
        if all(n <= cap for n in collections.Counter(h for _, h in held).values()):
            best = max(best, (len(held), -sum(p not in kept for p in held)))
    return best[0], -best[1]


@pytest.mark.parametrize("seed", range(150))
def test_small_teams_match_enumeration(seed):
    rng = random.Random(seed)
    events, households = list(range(1, rng.randint(2, 4))), list(range(1, rng.randint(2, 6)))
    tenure = {h: rng.choice([-2, -1, 0, 0, 1, 2, 3]) for h in households}
    eligible = {e: [h for h in households if rng.random() < 0.7] for e in events}
    kept = {(e, h) for e in events for h in households if rng.random() < 0.4}
    filled, changes, roster = fullest_roster(events, eligible, tenure, kept)
    held = [(e, h) for e, duty in roster.items() for h in duty]
    assert all(lawful(duty, tenure) and set(duty) <= set(eligible[e]) for e, duty in roster.items())
    assert max(collections.Counter(h for _, h in held).values(), default=0) <= 2
    assert (len(held), sum(p not in kept for p in held)) == (filled, changes)
    assert (filled, changes) == best_by_enumeration(events, eligible, tenure, kept)


def rows_by_team(df):
    teams = collections.defaultdict(list)
    for row in df.collect():
        teams[row.team_id].append(row)
    return teams


def test_partial_rosters_of_the_team_tables(spark):
    folder = data_dir("sf0.01")
    short = {r.team_id for r in jobs.roster_status(spark, folder).where("status = 'Infeasible'").collect()}
    teams = rows_by_team(jobs.partial_roster(spark, folder))
    assert short and set(teams) == short
    for rows in teams.values():
        assert len({r.event_id for r in rows}) == len(rows)
        empty = sum((r.duty1 == "-") + (r.duty2 == "-") for r in rows)
        assert {r.open_seats for r in rows} == {empty} and empty >= 1
        assert not any(r.duty1 == "-" and r.duty2 != "-" for r in rows)


def test_mended_rosters_of_the_team_tables(spark):
    folder = data_dir("sf0.01")
    edited = {(r.team_id, r.event_id): {r.duty1, r.duty2} for r in jobs.roster_from_edits(spark, folder).collect()}
    teams = rows_by_team(jobs.repair_roster(spark, folder))
    assert teams
    for team, rows in teams.items():
        new = sum(len({r.duty1, r.duty2} - edited.get((team, r.event_id), set())) for r in rows)
        assert {r.changes for r in rows} == {new}
        served = collections.Counter(name for r in rows for name in (r.duty1, r.duty2))
        assert "-" not in served and max(served.values()) <= 2
    assert any(rows[0].changes for rows in teams.values())
