"""Optimal duty assignment, one independent problem per team.

For each team: put ``seats`` (two) eligible candidates on every duty event, each candidate on
at most ``period_cap`` events, so that the highest cumulative load (past duties plus duties
assigned), idle candidates included, is as low as possible, and every pair's years of
membership sum to at least 1.

Only ``M`` in ``B .. B + period_cap`` can be optimal, where ``B`` is the highest past count
among candidates.  Each ``M`` is a flow problem: source -> event (capacity 2), event ->
household directly for "senior" households and through a gate of capacity 1 for "junior"
ones, household -> sink with capacity ``min(period_cap, M - prior_count)``.  A gate lets at
most one junior sit at an event, which is exactly the pair rule when no tenure is negative
(seniors have tenure >= 1, juniors 0).  With negative tenures an event may instead use the
split seniors >= s, juniors >= 1 - s for some s > 1.  The flow is first solved with every junior
allowed, and only an event whose pair then breaks the rule is tried with each of its splits.  Units into the sink cost the square of the household's
running total, so among optimal rosters the flow picks an even spread.

Spark groups the inputs by team (``cogroup(...).applyInPandas``); a team's problem is small
(tens of events and households), so each team is solved inside one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.operators.common import ship_package
from rosterkit.operators.flow import FlowGraph

SOLUTION_SCHEMA = "team_id long, status string, max_load long, event_id long, parent_id long"
OPTIMAL, INFEASIBLE = "Optimal", "Infeasible"


def _flow_roster(events, eligible, prior, tenure, caps, bounds, seats):
    """One flow try; returns {event: [households]} or None when some seat stays empty.

    ``bounds`` has, per event, the least tenure of seniors and of juniors.
    """
    households = sorted(prior)
    e_node = {e: 2 + i for i, e in enumerate(events)}
    g_node = {e: 2 + len(events) + i for i, e in enumerate(events)}
    h_node = {h: 2 + 2 * len(events) + i for i, h in enumerate(households)}
    g = FlowGraph(2 + 2 * len(events) + len(households))
    handles = []
    for e in events:
        senior, junior = bounds[e]
        g.add_edge(0, e_node[e], seats, 0)
        g.add_edge(e_node[e], g_node[e], 1, 0)
        for h in eligible[e]:
            if tenure[h] >= senior:
                handles.append((e, h, g.add_edge(e_node[e], h_node[h], 1, 0)))
            elif tenure[h] >= junior:
                handles.append((e, h, g.add_edge(g_node[e], h_node[h], 1, 0)))
    for h in households:
        for j in range(1, caps[h] + 1):
            g.add_edge(h_node[h], 1, 1, (prior[h] + j) ** 2)
    need = seats * len(events)
    if g.min_cost_flow(0, 1, need) < need:
        return None
    roster: dict[int, list[int]] = {e: [] for e in events}
    for e, h, handle in handles:
        if g.used(handle):
            roster[e].append(h)
    return roster


def _lawful_roster(events, eligible, prior, tenure, caps, splits, bounds, seats):
    """A roster whose pairs all keep the tenure rule, or None; settles one broken event after another."""
    roster = _flow_roster(events, eligible, prior, tenure, caps, bounds, seats)
    if roster is None:
        return None
    broken = next((e for e in events if sum(tenure[h] for h in roster[e]) < 1), None)
    if broken is None:
        return roster
    tries = (_lawful_roster(events, eligible, prior, tenure, caps, splits, {**bounds, broken: (s, 1 - s)}, seats)
             for s in splits[broken])
    return next((found for found in tries if found is not None), None)


def solve_team(events, eligible, prior, tenure, period_cap=2, seats=2):
    """Exact min-max assignment of one team.

    events: event ids; eligible: event id -> eligible candidate ids; prior / tenure: candidate
    id -> past duty count / years of membership.  Returns (status, max_load, roster).
    """
    if seats != 2:
        raise ValueError("the pair rule on years of membership needs exactly two seats")
    events = sorted(events)
    if not prior or any(len(eligible.get(e, ())) < seats for e in events):
        return INFEASIBLE, None, {}
    eligible = {e: sorted(set(eligible[e])) for e in events}
    splits = {e: [1, *sorted({1 - tenure[h] for h in eligible[e] if tenure[h] < 0})] for e in events}
    bounds = {e: (1, 1 - max(1, *(tenure[h] for h in eligible[e]))) for e in events}
    top = max(prior.values())
    for m in range(top, top + period_cap + 1):
        caps = {h: min(period_cap, m - p) for h, p in prior.items()}
        if sum(caps.values()) < seats * len(events):
            continue
        roster = _lawful_roster(events, eligible, prior, tenure, caps, splits, bounds, seats)
        if roster is not None:
            return OPTIMAL, m, roster
    return INFEASIBLE, None, {}


def least_cutoff(events, eligible, prior, tenure, barred=None, first=8, period_cap=2, seats=2):
    """The lowest cutoff, from ``first`` up, at which the team has a roster.

    Returns (cutoff, number of candidates, highest load), or None.  ``barred`` is the least past
    duty count at which a candidate makes the team invalid.  Only the past counts of households
    matter as cutoffs.  One flow grows with them: each step adds the households it lets in and
    keeps the seats filled so far, and the exact solver runs only once every seat can be filled.
    """
    events = sorted(events)
    of_household: dict[int, list[int]] = {}
    for event in events:
        for h in set(eligible.get(event, ())):
            of_household.setdefault(h, []).append(event)
    flow = FlowGraph(2)
    nodes = {event: flow.add_node() for event in events}
    for node in nodes.values():
        flow.add_edge(0, node, seats, 0)
    waiting = sorted(prior, key=lambda h: (prior[h], h), reverse=True)
    filled, need = 0, seats * len(events)
    for cutoff in sorted({first, *(p for p in prior.values() if p > first)}):
        if barred is not None and cutoff >= barred:
            return None
        while waiting and prior[waiting[-1]] <= cutoff:
            h = waiting.pop()
            node = flow.add_node()
            flow.add_edge(node, 1, period_cap, 0)
            for event in of_household.get(h, ()):
                flow.add_edge(nodes[event], node, 1, 0)
        filled += flow.min_cost_flow(0, 1, need - filled)
        if filled == need:
            inside = {h: p for h, p in prior.items() if p <= cutoff}
            status, load, _ = solve_team(events, {e: [h for h in eligible[e] if h in inside] for e in events},
                                         inside, tenure, period_cap, seats)
            if status == OPTIMAL:
                return cutoff, len(inside), load
    return None


def team_problem(pairs: pd.DataFrame, candidates: pd.DataFrame) -> tuple:
    """(events, eligible, prior, tenure) of one team's rows."""
    events = sorted(int(e) for e in pairs["event_id"].unique())
    eligible: dict[int, list[int]] = {e: [] for e in events}
    for e, h in pairs.dropna(subset=["parent_id"])[["event_id", "parent_id"]].itertuples(index=False):
        eligible[int(e)].append(int(h))
    prior = {int(h): int(p) for h, p in zip(candidates["parent_id"], candidates["prior_count"])}
    tenure = {int(h): int(t) for h, t in zip(candidates["parent_id"], candidates["tenure_years"])}
    return events, {e: [h for h in hs if h in prior] for e, hs in eligible.items()}, prior, tenure


def _solve_group(pairs: pd.DataFrame, candidates: pd.DataFrame, period_cap: int, seats: int) -> pd.DataFrame:
    team = pairs["team_id"].iloc[0] if len(pairs) else candidates["team_id"].iloc[0]
    status, max_load, roster = solve_team(*team_problem(pairs, candidates), period_cap, seats)
    rows = [(team, status, max_load, None, None)]
    rows += [(team, status, max_load, e, h) for e, hs in roster.items() for h in hs]
    out = pd.DataFrame(rows, columns=["team_id", "status", "max_load", "event_id", "parent_id"])
    return out.astype({"team_id": "int64", "max_load": "Int64", "event_id": "Int64", "parent_id": "Int64"})


def by_team(event_ids: DataFrame, pairs: DataFrame, candidates: DataFrame, *columns: str):
    """Events with their eligible pairs, and candidates with ``columns``, grouped by team for one task each.

    Events are left-joined to their eligible pairs so that an event nobody may serve still
    reaches the solver (and makes its team infeasible); every candidate is passed, idle or
    not, because idle candidates count toward the highest load.
    """
    left = event_ids.join(pairs, ["team_id", "event_id"], "left").select("team_id", "event_id", "parent_id")
    right = candidates.join(event_ids.select("team_id").distinct(), "team_id", "left_semi").select(
        "team_id", "parent_id", "prior_count", "tenure_years", *columns
    )
    ship_package()
    return left.groupBy("team_id").cogroup(right.groupBy("team_id"))


def solve(event_ids: DataFrame, pairs: DataFrame, candidates: DataFrame,
          period_cap: int = 2, seats: int = 2) -> DataFrame:
    """Status rows (event_id null) and seat rows per team, for the teams in ``event_ids``."""

    def run(l_pdf: pd.DataFrame, r_pdf: pd.DataFrame) -> pd.DataFrame:
        if len(l_pdf) == 0:
            return pd.DataFrame(columns=["team_id", "status", "max_load", "event_id", "parent_id"])
        return _solve_group(l_pdf, r_pdf, period_cap, seats)

    return by_team(event_ids, pairs, candidates).applyInPandas(run, SOLUTION_SCHEMA)


def cutoff_choice(event_ids: DataFrame, pairs: DataFrame, candidates: DataFrame, first: int = 8,
                  period_cap: int = 2, seats: int = 2) -> DataFrame:
    """(team_id, cutoff, candidates, max_load) of the teams that some cutoff from ``first`` up lets plan.

    ``candidates`` are all profiled households, whatever their past count, with ``valid`` telling
    whether the household's day preferences can be read.
    """
    def run(l_pdf: pd.DataFrame, r_pdf: pd.DataFrame) -> pd.DataFrame:
        columns = ["team_id", "cutoff", "candidates", "max_load"]
        if len(l_pdf) == 0 or len(r_pdf) == 0:
            return pd.DataFrame(columns=columns)
        invalid = r_pdf.loc[~r_pdf["valid"], "prior_count"]
        found = least_cutoff(*team_problem(l_pdf, r_pdf), int(invalid.min()) if len(invalid) else None, first, period_cap, seats)
        return pd.DataFrame([(l_pdf["team_id"].iloc[0], *found)] if found else [], columns=columns)

    return by_team(event_ids, pairs, candidates, "valid").applyInPandas(
        run, "team_id long, cutoff long, candidates long, max_load long")


def assignments(solution: DataFrame) -> DataFrame:
    return solution.filter(F.col("event_id").isNotNull() & (F.col("status") == OPTIMAL)).select(
        "team_id", "event_id", "parent_id"
    )


def statuses(solution: DataFrame) -> DataFrame:
    return solution.filter(F.col("event_id").isNull()).select("team_id", "status", "max_load")
