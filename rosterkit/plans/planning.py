"""The planning job for all teams at once: validate, profile, pair, assign and report.

``Planner`` names every intermediate table of the job once, so that each job reads the same
definitions.  Nothing is computed until an action runs; the solver output is written once
as a table because the roster, the status table and the load report all read it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.config import DEFAULT, PlanParams
from rosterkit.functions.days import day_mask
from rosterkit.operators import assign, edits, households as hh, history as hist, pairs, profile, report, schedule as sch
from rosterkit.operators.common import without_teams
from rosterkit.sources.tables import Tables
from rosterkit.sources.workspace import run_dir, write_once

INVALID, EMPTY = "Invalid", "Empty"


class Planner:
    """Intermediate tables of the planning job.

    With ``reuse`` the tables that several actions read (duty events, candidates, eligible
    pairs, validation and status) are written once to a new folder of the shared workspace.
    Each planner has its own, so a later job sees the source tables as they are by then.
    """

    def __init__(self, tables: Tables, params: PlanParams = DEFAULT, reuse: bool = False):
        self.t = tables
        self.p = params
        self.reuse = reuse

    def _keep(self, df: DataFrame) -> DataFrame:
        return write_once(df, "planning") if self.reuse else df

    # --- schedule -------------------------------------------------------------------------
    @cached_property
    def event_rows(self) -> DataFrame:
        """Duty event rows with time_range kept, for the validation reports."""
        return sch.duty_event_rows(self.t.schedule, self.t.weekdays)

    @cached_property
    def events(self) -> DataFrame:
        return self._keep(self.event_rows.select(*sch.NORMALIZED_COLUMNS, "day_id"))

    @cached_property
    def event_ids(self) -> DataFrame:
        return sch.duty_event_ids(self.events)

    @cached_property
    def anchors(self) -> DataFrame:
        return sch.anchor_dates(self.events)

    # --- households -------------------------------------------------------------------------
    @cached_property
    def ambiguous(self) -> DataFrame:
        return hh.ambiguous_teams(self.t.households)

    @cached_property
    def active(self) -> DataFrame:
        return hh.active_households(self.t.households, self.anchors, self.p.new_member_days)

    @cached_property
    def children(self) -> DataFrame:
        return hh.child_sums(self.t.members)

    @cached_property
    def flags(self) -> DataFrame:
        return hh.household_flags(self.active, self.children, self.ambiguous)

    @cached_property
    def counts(self) -> DataFrame:
        return hist.duty_counts(self.t.history, self.active, self.ambiguous)

    @cached_property
    def profile(self) -> DataFrame:
        return profile.household_profile(self.flags, self.counts, self.p.as_of)

    @cached_property
    def candidates(self) -> DataFrame:
        return self._keep(profile.candidate_profiles(self.profile, self.p.cutoff))

    # --- pairs --------------------------------------------------------------------------------
    @cached_property
    def household_cats(self) -> DataFrame:
        return profile.household_categories(self.candidates, self.t.categories)

    @cached_property
    def event_cats(self) -> DataFrame:
        return profile.event_categories(self.events, self.t.categories)

    @cached_property
    def category_pairs(self) -> DataFrame:
        return pairs.category_match_pairs(self.event_cats, self.household_cats)

    @cached_property
    def eligible(self) -> DataFrame:
        found = pairs.eligible_pairs(self.events, self.candidates, self.category_pairs)
        if self.p.all_category_rule:
            found = pairs.all_category_pairs(found, self.event_cats, self.candidates)
        return self._keep(found)

    # --- validation ----------------------------------------------------------------------------
    @cached_property
    def repeated_households(self) -> DataFrame:
        return hh.duplicate_household_rows(self.t.households)

    @cached_property
    def validation(self) -> DataFrame:
        """(team_id, reason, n): one row per team and failed check."""
        def per_team(df: DataFrame, reason: str) -> DataFrame:
            return df.groupBy("team_id").agg(F.count(F.lit(1)).alias("n")).withColumn("reason", F.lit(reason))

        failed = (
            per_team(self.repeated_households, "duplicate_household")
            .unionByName(per_team(sch.unparsable_times(self.t.schedule), "bad_time"))
            .unionByName(per_team(
                self.event_rows.join(sch.duplicate_event_ids(self.event_rows).select("team_id", "event_id"),
                                     ["team_id", "event_id"], "left_semi"),
                "duplicate_event_id"))
            .unionByName(per_team(sch.overlong_events(self.event_rows, self.p.max_minutes), "overlong_event"))
        )
        bad_prefs = self.candidates.filter(day_mask(F.col("day_prefs")).isNull())
        late = without_teams(per_team(bad_prefs, "bad_day_prefs"), failed)
        return self._keep(failed.unionByName(late).select("team_id", "reason", "n"))

    @cached_property
    def invalid_teams(self) -> DataFrame:
        return self.validation.select("team_id").distinct()

    # --- assignment ------------------------------------------------------------------------------
    @cached_property
    def solution(self) -> DataFrame:
        """Solver output for every team that passes validation and has duty events.

        Written once as a table in the shared workspace and read back: three results read it,
        and the written table cuts the lineage, so a lost executor never reruns the solver.
        """
        path = run_dir(self.t.spark, "solution")
        ids = without_teams(self.event_ids, self.invalid_teams)
        solved = assign.solve(ids, self.eligible, self.candidates, self.p.period_cap, self.p.seats)
        solved.write.mode("overwrite").parquet(path)
        return self.t.spark.read.schema(assign.SOLUTION_SCHEMA).parquet(path)

    @cached_property
    def status(self) -> DataFrame:
        """(team_id, status, max_load) for every team in the schedule."""
        teams = self.t.schedule.select("team_id").distinct()
        planned = assign.statuses(self.solution)
        has_events = self.event_ids.select("team_id").distinct().withColumn("_events", F.lit(True))
        bad = self.invalid_teams.withColumn("_invalid", F.lit(True))
        joined = teams.join(bad, "team_id", "left").join(has_events, "team_id", "left").join(planned, "team_id", "left")
        status = (
            F.when(F.col("_invalid"), F.lit(INVALID))
            .when(F.col("_events").isNull(), F.lit(EMPTY))
            .otherwise(F.col("status"))
        )
        return self._keep(joined.select(
            "team_id", status.alias("status"),
            F.when(status == assign.OPTIMAL, F.col("max_load")).cast("bigint").alias("max_load"),
        ))

    @cached_property
    def optimal_teams(self) -> DataFrame:
        return self.status.filter(F.col("status") == assign.OPTIMAL).select("team_id")

    @cached_property
    def assigned(self) -> DataFrame:
        return assign.assignments(self.solution)

    @cached_property
    def seats(self) -> DataFrame:
        return report.pivot_seats(self.assigned, self.candidates)

    @cached_property
    def roster(self) -> DataFrame:
        """Roster rows of teams whose status is Optimal or Empty."""
        shown = self.status.filter(F.col("status").isin(assign.OPTIMAL, EMPTY)).select("team_id")
        rows = self.t.schedule.join(shown, "team_id", "left_semi")
        return report.roster(rows, self.seats)

    @cached_property
    def totals(self) -> DataFrame:
        return report.load_totals(self.candidates, self.assigned, self.optimal_teams)

    @cached_property
    def load_report(self) -> DataFrame:
        return report.load_report(self.profile, self.assigned, self.optimal_teams)

    # --- edited rosters ----------------------------------------------------------------------------
    @cached_property
    def edited(self) -> tuple[DataFrame, DataFrame]:
        return edits.edited_roster(self.event_ids, self.t.roster_edits, self.t.households, self.ambiguous)


class InvalidInput(ValueError):
    """An input that strict planning doesn't accept."""


def require_valid(planner: Planner) -> None:
    """Stops with an error that names the first team, by id, that fails validation, and why.

    The check runs as a job of its own before anything is planned or written.
    """
    first = planner.validation.orderBy("team_id", "reason").first()
    if first is not None:
        raise InvalidInput(f"team {first['team_id']} can't be planned: {first['reason']} in {first['n']} row(s)")


def write_plan(planner: Planner, out_dir: str) -> dict[str, str]:
    """Runs the whole planning job and writes its tables under ``out_dir``.

    Writes the per-team status, the rows of teams failing validation (quarantined, not
    planned), the roster and the per-household load report.  Returns the table paths.
    """
    paths = {name: f"{out_dir}/{name}" for name in
             ("status", "validation", "quarantine_schedule", "quarantine_households", "roster", "load_report")}
    planner.status.write.mode("overwrite").parquet(paths["status"])
    planner.validation.write.mode("overwrite").parquet(paths["validation"])
    bad = planner.invalid_teams
    planner.t.schedule.join(bad, "team_id", "left_semi").write.mode("overwrite").parquet(paths["quarantine_schedule"])
    planner.t.households.join(bad, "team_id", "left_semi").write.mode("overwrite").parquet(paths["quarantine_households"])
    planner.roster.write.mode("overwrite").parquet(paths["roster"])
    planner.load_report.write.mode("overwrite").parquet(paths["load_report"])
    return paths
