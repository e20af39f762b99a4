"""The per-team assignment is optimal and follows every rule.

Small teams are checked against brute-force enumeration of every roster.
"""

from __future__ import annotations

import itertools
import random

import pytest

from rosterkit.operators.assign import INFEASIBLE, OPTIMAL, solve_team


def brute_force(events, eligible, prior, tenure, cap=2):
    """Least achievable highest load over all valid rosters, or None when none exists."""
    options = [list(itertools.combinations(sorted(eligible[e]), 2)) for e in events]
    best = None
    for pick in itertools.product(*options):
        load = dict.fromkeys(prior, 0)
        ok = True
        for a, b in pick:
            if tenure[a] + tenure[b] < 1:
                ok = False
                break
            load[a] += 1
            load[b] += 1
        if not ok or any(v > cap for v in load.values()):
            continue
        top = max(prior[h] + load[h] for h in prior)
        best = top if best is None else min(best, top)
    return best


def check_roster(events, eligible, prior, tenure, max_load, roster, cap=2):
    load = dict.fromkeys(prior, 0)
    for e in events:
        pair = roster[e]
        assert len(pair) == 2 and len(set(pair)) == 2
        assert all(h in eligible[e] for h in pair)
        assert tenure[pair[0]] + tenure[pair[1]] >= 1
        for h in pair:
            load[h] += 1
    assert all(v <= cap for v in load.values())
    assert max(prior[h] + load[h] for h in prior) == max_load


# Households A, B, C, D are 1, 2, 3, 4; every pair is eligible unless noted.
CASES = [
    ("even spread", 2, [0, 0, 0, 0], [1, 1, 1, 1], None, 1),
    ("idle household sets the maximum", 1, [8, 0, 0, 5], [1, 1, 1, 1], None, 8),
    ("both serve twice", 2, [3, 3], [1, 1], None, 5),
    ("cap too tight", 3, [0, 0], [1, 1], None, None),
    ("busy veteran needed", 1, [0, 0, 5], [0, 0, 1], None, 6),
    ("novices only", 1, [0, 0], [0, 0], None, None),
    ("negative tenure cancels a veteran", 1, [0, 0], [-1, 1], None, None),
    ("negative tenure forces the senior in", 1, [0, 0, 3], [-1, 1, 2], None, 4),
    ("only one eligible", 1, [0, 0], [1, 1], {1: [1]}, None),
    ("greedy fails", 2, [0, 0, 0, 0], [1, 1, 1, 1], {1: [1, 2, 3, 4], 2: [1, 2]}, 1),
]


@pytest.mark.parametrize("name,n_events,priors,tenures,elig,expected", CASES, ids=[c[0] for c in CASES])
def test_worked_cases(name, n_events, priors, tenures, elig, expected):
    households = list(range(1, len(priors) + 1))
    prior = dict(zip(households, priors))
    tenure = dict(zip(households, tenures))
    events = list(range(1, n_events + 1))
    eligible = elig or {e: households for e in events}
    status, max_load, roster = solve_team(events, eligible, prior, tenure)
    if expected is None:
        assert status == INFEASIBLE
        assert brute_force(events, eligible, prior, tenure) is None
    else:
        assert status == OPTIMAL and max_load == expected
        check_roster(events, eligible, prior, tenure, max_load, roster)


def test_idle_household_tie_break_spreads_load():
    prior = {1: 8, 2: 0, 3: 0, 4: 5}
    _, _, roster = solve_team([1], {1: [1, 2, 3, 4]}, prior, dict.fromkeys(prior, 1))
    assert sorted(roster[1]) == [2, 3]


@pytest.mark.parametrize("seed", range(60))
def test_random_small_teams_match_brute_force(seed):
    rng = random.Random(seed)
    households = list(range(1, rng.randint(2, 6) + 1))
    events = list(range(1, rng.randint(1, 3) + 1))
    prior = {h: rng.randint(0, 4) for h in households}
    tenure = {h: rng.choice([-1, 0, 0, 1, 1, 2, 3]) for h in households}
    eligible = {e: [h for h in households if rng.random() < 0.75] for e in events}
    expected = brute_force(events, eligible, prior, tenure)
    status, max_load, roster = solve_team(events, eligible, prior, tenure)
    if expected is None:
        assert status == INFEASIBLE
    else:
        assert status == OPTIMAL and max_load == expected
        check_roster(events, eligible, prior, tenure, max_load, roster)


def test_many_events_with_one_household_before_its_first_year():
    events = list(range(13))
    tenure = {h: 3 for h in range(30)} | {30: -1}
    prior = {h: h % 5 for h in tenure}
    status, load, roster = solve_team(events, {e: list(tenure) for e in events}, prior, tenure)
    assert status == "Optimal" and load == 4
    assert all(len(set(pair)) == 2 and sum(tenure[h] for h in pair) >= 1 for pair in roster.values())
