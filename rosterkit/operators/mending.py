"""Rosters for teams that can't simply be planned anew: incomplete ones, and hand-edited ones to mend.

Both ask for the lawful roster that fills the most seats and, among those, changes the fewest
placements.  A minimum-cost flow finds it: source -> event (capacity 2), event -> household
(cost 0 for a placement to keep, else 1), household -> sink (capacity ``period_cap``).  Households
with under a year of membership are reached through a gate of capacity 1 per event, since a pair's
years must sum to at least 1.  Each team is solved in a task of its own.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.operators.assign import by_team, team_problem
from rosterkit.operators.flow import FlowGraph
from rosterkit.operators.report import EMPTY_SEAT

SEATS = 2
ROSTER_SCHEMA = "team_id long, event_id long, duty1 string, duty2 string, open_seats long, changes long"


def _fill(events, eligible, tenure, kept, bounds, period_cap):
    """One flow: (seats filled, minus the placements changed, {event: households}).

    ``bounds`` has, per event, the least tenure of its seniors and of its one junior.
    """
    graph = FlowGraph(2)
    households = {h: graph.add_node() for h in sorted({h for e in events for h in eligible[e]})}
    for node in households.values():
        graph.add_edge(node, 1, period_cap, 0)
    placements = []
    for e in events:
        senior, junior = bounds[e]
        node, gate = graph.add_node(), graph.add_node()
        graph.add_edge(0, node, SEATS, 0)
        graph.add_edge(node, gate, 1, 0)
        for h in eligible[e]:
            if tenure[h] >= min(senior, junior):
                start = node if tenure[h] >= senior else gate
                placements.append((e, h, graph.add_edge(start, households[h], 1, int((e, h) not in kept))))
    filled = graph.min_cost_flow(0, 1, SEATS * len(events))
    used = [(e, h) for e, h, edge in placements if graph.used(edge)]
    return filled, -sum(p not in kept for p in used), {e: [h for at, h in used if at == e] for e in events}


def fullest_roster(events, eligible, tenure, kept=frozenset(), period_cap=2):
    """The lawful roster with the most seats filled and, among those, the fewest placements not in ``kept``.

    Returns (seats filled, such placements, {event: households}).  Where years are negative, a pair
    with one senior can still break the rule.  That event is then tried with every least tenure its
    senior may need, until a try is as good as the roster that broke it.
    """
    events = sorted(events)
    eligible = {e: sorted(set(eligible.get(e, ()))) for e in events}

    def search(bounds):
        found = _fill(events, eligible, tenure, kept, bounds, period_cap)
        broken = next((e for e, hs in found[2].items() if len(hs) == SEATS and sum(tenure[h] for h in hs) < 1), None)
        if broken is None:
            return found
        best = None
        for senior in sorted({1, *(1 - tenure[h] for h in eligible[broken] if tenure[h] < 0)}):
            tried = search({**bounds, broken: (senior, 1 - senior)})
            if best is None or tried[:2] > best[:2]:
                best = tried
            if best[:2] == found[:2]:
                break
        return best

    filled, unchanged, roster = search({e: (1, float("-inf")) for e in events})
    return filled, -unchanged, roster


def fullest_rosters(event_ids: DataFrame, pairs: DataFrame, candidates: DataFrame, kept: DataFrame | None = None,
                    period_cap: int = 2) -> DataFrame:
    """Every event of ``event_ids`` with the names on duty, and its team's open seats and changed placements.

    ``kept`` lists (team_id, event_id, parent_id) placements worth keeping.  The lower parent_id is
    duty1; an open seat is '-'.
    """
    if kept is None:
        marked = candidates.withColumn("kept", F.array().cast("array<bigint>"))
    else:
        events_kept = kept.groupBy("team_id", "parent_id").agg(F.collect_set("event_id").alias("kept"))
        marked = candidates.join(events_kept, ["team_id", "parent_id"], "left").withColumn(
            "kept", F.coalesce("kept", F.array().cast("array<bigint>")))

    def run(l_pdf: pd.DataFrame, r_pdf: pd.DataFrame) -> pd.DataFrame:
        columns = ["team_id", "event_id", "duty1", "duty2", "open_seats", "changes"]
        if len(l_pdf) == 0:
            return pd.DataFrame(columns=columns)
        events, eligible, _, tenure = team_problem(l_pdf, r_pdf)
        names = dict(zip(r_pdf["parent_id"], r_pdf["parent_name"]))
        keep = {(int(e), int(h)) for h, es in zip(r_pdf["parent_id"], r_pdf["kept"]) for e in es}
        filled, changes, roster = fullest_roster(events, eligible, tenure, keep, period_cap)
        rows = []
        for e in events:
            duty = [names[h] for h in sorted(roster[e])] + [EMPTY_SEAT] * (SEATS - len(roster[e]))
            rows.append((l_pdf["team_id"].iloc[0], e, *duty, SEATS * len(events) - filled, changes))
        return pd.DataFrame(rows, columns=columns)

    return by_team(event_ids, pairs, marked, "parent_name", "kept").applyInPandas(run, ROSTER_SCHEMA)
