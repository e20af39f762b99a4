"""Runnable jobs: each takes a SparkSession and a folder of team tables and returns a DataFrame.

These are the entry points a data team schedules.  Each one reads the whole tables of the
folder with declared schemas and composes the operators of :mod:`rosterkit.operators`;
planning jobs take :class:`rosterkit.config.PlanParams`, such as another cutoff or date.
"""

from __future__ import annotations

import time
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.config import DEFAULT, PlanParams
from rosterkit.functions.days import day_mask
from rosterkit.operators import assign, closing, edits, households as hh, history as hist, mending, messages as msg, pairs, profile, report
from rosterkit.operators import schedule as sch
from rosterkit.operators.common import without_teams
from rosterkit.plans import replay
from rosterkit.plans.planning import Planner, require_valid, write_plan
from rosterkit.sources import files, sinks
from rosterkit.sources.schemas import EDITED_ROSTER, FLAG_COLUMNS, HISTORY, ROSTER
from rosterkit.sources.tables import load
from rosterkit.sources.workspace import keyed_dir, run_dir, write_once
from rosterkit.streaming import streams
from rosterkit.streaming.versioned import commit_version, read_latest

# Source tables the planning jobs read, staged together.
STAGED_TABLES = ["households", "members", "schedule", "history", "weekdays", "categories"]


def _planner(spark: SparkSession, base_dir: str, reuse: bool = False, params: PlanParams = DEFAULT) -> Planner:
    return Planner(load(spark, base_dir), params, reuse)


# --- schedule ----------------------------------------------------------------------------------

def normalize_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every schedule row with start, end and duration minutes and the working columns."""
    return sch.normalize_schedule(load(spark, base_dir).schedule)


def duty_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schedule rows needing duty parents on a known day type, with the day id (7 = holiday)."""
    return _planner(spark, base_dir).events


def unknown_day_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows needing duty whose day name matches no day type, which planning would skip."""
    t = load(spark, base_dir)
    return sch.unknown_day_events(t.schedule, t.weekdays)


def duplicate_event_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event ids carried by more than one duty event row of a team; such a team cannot be planned."""
    return sch.duplicate_event_ids(_planner(spark, base_dir).events)


def overlong_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duty events over three hours, which should have been split before planning."""
    return sch.overlong_events(_planner(spark, base_dir).event_rows, DEFAULT.max_minutes)


def unparsable_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schedule rows whose time range gives no start or no end clock time."""
    return sch.unparsable_times(load(spark, base_dir).schedule)


def anchor_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each team's anchor: the date of its duty event with the lowest id, for the membership rule."""
    return _planner(spark, base_dir).anchors


def split_long_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slots over four hours halved on a 30-minute grid, with clock times."""
    return sch.split_long_slots(load(spark, base_dir).schedule)


def day_name_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose written day name disagrees with the calendar and the holiday list."""
    t = load(spark, base_dir)
    return sch.day_name_check(t.schedule, t.holidays)


def label_tier_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which tiers (under, middle, top) each category label names."""
    t = load(spark, base_dir)
    return sch.label_tier_flags(t.schedule, t.history)


def label_grade_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which school grades, 1 to 6, each category label names."""
    t = load(spark, base_dir)
    return sch.label_grade_flags(t.schedule, t.history)


def flag_label_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed schedule flags that disagree with what their category labels say."""
    return sch.flag_label_mismatch(load(spark, base_dir).schedule)


# --- households -----------------------------------------------------------------------------------

def duplicate_households(spark: SparkSession, base_dir: str) -> DataFrame:
    """Household ids or names used more than once in a team, which make names ambiguous."""
    return hh.duplicate_households(load(spark, base_dir).households)


def active_households(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-staff households that joined more than 90 days before their team's anchor."""
    return _planner(spark, base_dir).active


def recent_joiners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-staff households left out because they joined 90 days or less before the anchor."""
    p = _planner(spark, base_dir)
    return hh.recent_joiners(p.t.households, p.anchors, DEFAULT.new_member_days)


def household_tenure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fiscal year of joining and years of membership of every household."""
    return hh.household_tenure(load(spark, base_dir).households, DEFAULT.as_of)


def day_masks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each household's accepted day types as an eight-bit mask."""
    return hh.day_masks(load(spark, base_dir).households)


def household_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Households joined to their children."""
    t = load(spark, base_dir)
    return hh.household_members(t.households, t.members)


def member_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 18 one-hot category flags of every child."""
    return hh.member_flags(load(spark, base_dir).members)


def household_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per active household with children, how many children fall in each category."""
    return _planner(spark, base_dir).flags.select("team_id", "parent_id", "parent_name", *FLAG_COLUMNS, "all_cat_only")


# --- history ------------------------------------------------------------------------------------------

def seat_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both duty seats of every history row, one row per seat."""
    return hist.seat_rows(load(spark, base_dir).history)


def duties_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every filled duty seat numbered per team in date order."""
    return hist.duties_by_date(load(spark, base_dir).history)


def duty_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Past duty count of each active household that has served at least once."""
    return _planner(spark, base_dir).counts


def history_duty_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every active household with its past duty count, fewest first per team."""
    p = _planner(spark, base_dir)
    return hist.history_duty_counts(p.t.history, p.active, p.ambiguous)


def unmatched_duty_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seat texts that name no household of their team, so they never count."""
    t = load(spark, base_dir)
    return hist.unmatched_duty_names(t.history, t.households)


def fiscal_year_duty_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seats held per household and April-to-March fiscal year."""
    p = _planner(spark, base_dir)
    return hist.fiscal_year_duty_counts(p.t.history, p.t.households, p.ambiguous)


# --- profiles and pairs ------------------------------------------------------------------------------------

def household_profile(spark: SparkSession, base_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Planning profile per active household: category counts, past duties, membership years."""
    return _planner(spark, base_dir, params=params).profile.select(
        "team_id", "parent_id", "parent_name", "staff", "joined_date", *FLAG_COLUMNS, "all_cat_only",
        "prior_count", "tenure_years",
    )


def roster_candidates(spark: SparkSession, base_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Profiled households whose past duty count is at most the cutoff."""
    return profile.roster_candidates(_planner(spark, base_dir, params=params).profile, params.cutoff)


def prior_load_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Before planning: number of candidates and the spread of their past counts per team."""
    return profile.prior_load_extremes(_planner(spark, base_dir).candidates)


def household_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate by category matrix of children counts."""
    return _planner(spark, base_dir).household_cats


def event_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duty event by category matrix of practising categories."""
    return _planner(spark, base_dir).event_cats


def candidate_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every duty event of a team with every candidate of the same team."""
    p = _planner(spark, base_dir)
    return pairs.candidate_pairs(p.event_ids, p.candidates)


def category_match_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs whose household has a child in a category practising at the event."""
    return _planner(spark, base_dir).category_pairs


def weekday_match_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs whose household accepts every day type of the event."""
    p = _planner(spark, base_dir)
    return pairs.weekday_match_pairs(p.events, p.candidates)


def eligible_pairs(spark: SparkSession, base_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Pairs a household may serve: a shared category and an accepted day type."""
    return _planner(spark, base_dir, params=params).eligible


def all_category_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligible pairs under the optional rule for households wanting all-category practices only."""
    p = _planner(spark, base_dir)
    return pairs.all_category_pairs(p.eligible, p.event_cats, p.candidates)


def thin_events(spark: SparkSession, base_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Duty events with fewer than two eligible households, which make a plan infeasible."""
    p = _planner(spark, base_dir, params=params)
    return pairs.thin_events(p.event_ids, p.eligible, params.seats)


def team_plan_size(spark: SparkSession, base_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Per team: events, candidates, eligible pairs, and seats needed against seats available."""
    p = _planner(spark, base_dir, params=params)
    return pairs.team_plan_size(p.event_ids, p.candidates, p.eligible, params.seats, params.period_cap)


# --- validation, assignment and reports -------------------------------------------------------------------------

def team_validation(spark: SparkSession, base_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Failed input checks per team; failing teams are quarantined and not planned."""
    return _planner(spark, base_dir, params=params).validation


def roster_status(spark: SparkSession, base_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Planning outcome per team (Invalid, Empty, Optimal, Infeasible) and the least highest load."""
    return _planner(spark, base_dir, True, params).status


def assign_duties(spark: SparkSession, base_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """An optimal assignment: two eligible households per duty event of every planned team."""
    return _planner(spark, base_dir, True, params).assigned


def pivot_seats(spark: SparkSession, base_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Each assigned event's two households as duty1 (lower id) and duty2 names."""
    return _planner(spark, base_dir, True, params).seats


def load_totals(spark: SparkSession, base_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Duties assigned now and the cumulative total of every candidate of planned teams."""
    return _planner(spark, base_dir, True, params).totals


def load_extremes(spark: SparkSession, base_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Highest and lowest cumulative load among each planned team's candidates."""
    return report.load_extremes(_planner(spark, base_dir, True, params).totals)


def load_report(spark: SparkSession, base_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Counts before and after the period for every profiled household of planned teams."""
    return _planner(spark, base_dir, True, params).load_report


def cutoff_choice(spark: SparkSession, base_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Per team the lowest cutoff, from the usual one up, at which its month can be planned.

    Gives the number of candidates and the highest load at that cutoff too; all three are null for
    teams that no cutoff helps.
    """
    p = _planner(spark, base_dir, True, replace(params, cutoff=2 ** 31 - 1))
    invalid = p.validation.where("reason <> 'bad_day_prefs'").select("team_id")
    everyone = p.candidates.withColumn("valid", day_mask(F.col("day_prefs")).isNotNull())
    found = assign.cutoff_choice(without_teams(p.event_ids, invalid), p.eligible, everyone, params.cutoff,
                                 params.period_cap, params.seats)
    return p.t.schedule.select("team_id").distinct().join(found, "team_id", "left").select(
        "team_id", "cutoff", "candidates", "max_load")


def partial_roster(spark: SparkSession, base_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """For teams without a complete roster, the one that leaves the fewest seats open ('-')."""
    p = _planner(spark, base_dir, True, params)
    short = p.status.filter(F.col("status") == assign.INFEASIBLE)
    return mending.fullest_rosters(p.event_ids.join(short, "team_id", "left_semi"), p.eligible, p.candidates,
                                   period_cap=params.period_cap).drop("changes")


def repair_roster(spark: SparkSession, base_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Each hand-edited roster mended to keep every planning rule with the fewest changed placements.

    Covers the edited teams that can be planned; how evenly the load is spread doesn't matter here.
    """
    p = _planner(spark, base_dir, True, params)
    seats, ids = p.edited
    return mending.fullest_rosters(ids.join(p.optimal_teams, "team_id", "left_semi"), p.eligible, p.candidates,
                                   edits.resolved_pairs(seats), params.period_cap).drop("open_seats")


def plan_strictly(spark: SparkSession, base_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """The planned roster, or an error naming the first team with bad input; nothing is set aside."""
    planner = _planner(spark, base_dir, True, params)
    require_valid(planner)
    return planner.roster


def plan_from_announcements(spark: SparkSession, base_dir: str, year: int = 2025, month: int = 1,
                            params: PlanParams = DEFAULT) -> DataFrame:
    """The roster of a month planned from its chat announcements alone.

    The announced slots are written as a schedule table and planned like any other, with the same
    validation, status and load report tables.
    """
    tables = load(spark, base_dir)
    planner = Planner(tables.replaced(schedule=replay.announced_month(tables, year, month)), params, True)
    paths = write_plan(planner, run_dir(spark, "plan_from_announcements"))
    return spark.read.schema(ROSTER).parquet(paths["roster"])


def replay_months(spark: SparkSession, base_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Every announced month planned with the history known before it, next to the real highest load."""
    tables = load(spark, base_dir)
    announced = write_once(replay.announced_schedule(tables), "announced-schedule")
    return replay.MonthPlanner(tables, announced, params).outcomes


# --- hand-edited rosters -------------------------------------------------------------------------------------

def roster_from_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every schedule row with the two names of its latest saved edit."""
    t = load(spark, base_dir)
    return report.roster(t.schedule, edits.roster_seats_from_edits(t.schedule, t.roster_edits))


def audit_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duty events of the edited roster without exactly two different households."""
    seats, ids = _planner(spark, base_dir).edited
    return edits.audit_headcount(seats, ids, DEFAULT.seats)


def audit_period_cap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Households on duty at more than two events in the edited roster."""
    seats, _ = _planner(spark, base_dir).edited
    return edits.audit_period_cap(seats, DEFAULT.period_cap)


def audit_experience(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edited pairs whose years of membership sum to less than one."""
    p = _planner(spark, base_dir)
    seats, _ = p.edited
    return edits.audit_experience(seats, hh.household_tenure(p.t.households, DEFAULT.as_of))


def audit_eligibility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edited seats held by households not eligible for that event."""
    p = _planner(spark, base_dir)
    seats, _ = p.edited
    return edits.audit_eligibility(seats, p.eligible)


def audit_same_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Households on duty at two or more events of one date in the edited roster."""
    p = _planner(spark, base_dir)
    seats, _ = p.edited
    return edits.audit_same_day(seats, p.events)


def standby_households(spark: SparkSession, base_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """For each event of the edited roster, the three least-loaded households that could step in."""
    p = _planner(spark, base_dir, True, params)
    seats, ids = p.edited
    return edits.standby_households(seats, ids, p.eligible, p.candidates, hh.household_tenure(p.t.households, params.as_of),
                                    period_cap=params.period_cap)


def write_announcements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each team's duty announcement for its chat, written from the edited roster."""
    t = load(spark, base_dir)
    return closing.duty_announcements(t.schedule, t.roster_edits)


def reconcile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duty seats announced in the chats but not recorded in the history as often, or the reverse."""
    return closing.reconcile_history(extract_history(spark, base_dir), load(spark, base_dir).history)


# --- jobs that write ------------------------------------------------------------------------------------------

def plan_roster(spark: SparkSession, base_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """The whole planning job; writes status, quarantine, roster and load report tables and
    returns the roster table as written."""
    paths = write_plan(_planner(spark, base_dir, True, params), run_dir(spark, "plan_roster"))
    return spark.read.schema(ROSTER).parquet(paths["roster"])


def apply_roster_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upserts every saved edit into the keyed roster table kept for this data folder."""
    t = load(spark, base_dir)
    table_dir = keyed_dir(spark, "roster_table", base_dir)
    keys = edits.schedule_keys(t.schedule)
    try:
        current = spark.read.schema(EDITED_ROSTER).parquet(f"{table_dir}/table")
    except AnalysisException:
        current = edits.empty_roster(keys)
    table, rejected = edits.merge_edits(current.unionByName(edits.empty_roster(keys)), t.roster_edits, keys)
    # The table is rewritten in place, so its lineage is cut first: persisted, then checkpointed.
    table = table.persist(StorageLevel.MEMORY_AND_DISK)
    table = table.checkpoint()
    table.write.mode("overwrite").parquet(f"{table_dir}/table")
    rejected.write.mode("overwrite").parquet(f"{table_dir}/rejected")
    return spark.read.schema(EDITED_ROSTER).parquet(f"{table_dir}/table")


def close_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The duty history with the edited roster of the planned month added to it.

    Each closing writes the whole table under a new version and then switches readers to it, so a
    closing cut short leaves the last one in force.
    """
    t = load(spark, base_dir)
    root = keyed_dir(spark, "closed_history", base_dir)
    commit_version(closing.close_month(t.history, t.schedule, t.roster_edits), root, time.time_ns())
    return read_latest(spark, root, HISTORY)


def stage_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copies the planning tables to the staging folder unless already staged; staged row counts."""
    return sinks.stage_tables(spark, base_dir, keyed_dir(spark, "staging", base_dir), STAGED_TABLES)


def list_source_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored source files with their names, sizes and change times, without reading them."""
    return files.list_source_files(spark, base_dir, pattern="*.parquet")


def history_with_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page-load job: stage missing tables, then resolve each seat to a household id."""
    staging = keyed_dir(spark, "staging", base_dir)
    sinks.stage_tables(spark, base_dir, staging, ["history", "households"])
    return hist.history_with_ids(sinks.read_staged(spark, staging, "history"),
                                 sinks.read_staged(spark, staging, "households"))


def publish_schedule_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes each distinct schedule row as one JSON document and reads them back."""
    path = keyed_dir(spark, "schedule_documents", base_dir)
    sinks.publish_documents(load(spark, base_dir).schedule, path)
    return sinks.read_documents(spark, path)


def export_roster_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exports the hand-edited roster as CSV with a header and reads the file back."""
    return sinks.export_roster_csv(roster_from_edits(spark, base_dir), run_dir(spark, "roster_csv"))


# --- chat announcements ---------------------------------------------------------------------------------------

def _messages(spark: SparkSession, base_dir: str):
    t = load(spark, base_dir)
    return t.messages, t.holidays


def message_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of every announcement, numbered and normalised."""
    return msg.message_lines(load(spark, base_dir).messages)


def segment_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each announcement line with its block number and whether it starts a block."""
    lines = msg.message_lines(msg.by_message(load(spark, base_dir).messages))
    return msg.segment_slots(lines).select("message_id", "line_no", "block_no", "is_boundary")


def slot_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each block's date, inherited from the last dated block above when it has none."""
    messages = load(spark, base_dir).messages
    return msg.slot_dates(msg.segment_slots(msg.message_lines(msg.by_message(messages))), messages)


def slot_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each block describes a practice match or a tournament."""
    return msg.slot_notes(msg.segment_slots(msg.message_lines(msg.by_message(load(spark, base_dir).messages))))


def slot_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time, categories and venue of every dated slot of every announcement."""
    slots = msg.slot_table(*_messages(spark, base_dir))
    return slots.select("message_id", "team_id", "block_no", "slot", "line_no", "month", "day",
                        "time_range", "m_cat", "f_cat", "place")


def slot_assignees(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two duty names of every slot that has a duty line."""
    slots = msg.slot_table(*_messages(spark, base_dir)).filter("has_duty = 1")
    d1, d2 = msg.duty_pair(slots["names"])
    return slots.select("message_id", "team_id", "block_no", "slot", d1.alias("duty1"), d2.alias("duty2"))


def latest_revision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slots that survive revisions: per message and date, those of the latest revision."""
    slots = msg.latest_revision(msg.slot_table(*_messages(spark, base_dir)))
    return slots.select("message_id", "team_id", "block_no", "slot", "month", "day", "version", "time_range")


def number_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event ids of each team's plan slots after revisions and splitting."""
    messages, holidays = _messages(spark, base_dir)
    plan = messages.filter("kind = 'plan'")
    slots = msg.split_slots(msg.latest_revision(msg.slot_table(plan, holidays, msg.duplicate_messages(messages))))
    return msg.number_events(slots, plan).select(
        "team_id", "event_id", "message_id", "block_no", "slot", "part", "month", "day", "time_range"
    )


def duplicate_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Announcements pasted more than once, with the copy that is kept."""
    return msg.duplicate_messages(load(spark, base_dir).messages)


def extract_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duty announcements turned into history rows with two duty names and a note."""
    messages, holidays = _messages(spark, base_dir)
    return msg.extract_history(messages, holidays, msg.duplicate_messages(messages))


def extract_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan announcements turned into schedule rows with flags, split slots and event ids."""
    messages, holidays = _messages(spark, base_dir)
    return msg.extract_schedule(messages, holidays, msg.duplicate_messages(messages))


# --- streams ------------------------------------------------------------------------------------------------------

def stream_duty_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running seat counts per team and name; reruns resume from the same checkpoint."""
    return streams.running_duty_counts(spark, base_dir, keyed_dir(spark, "stream_duty_counts", base_dir))


def stream_roster_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster edits upserted as they arrive; a late edit never replaces a newer one."""
    return streams.upsert_roster_edits(spark, base_dir, keyed_dir(spark, "stream_roster_edits", base_dir))


def stream_extract_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows extracted from duty announcements as they arrive."""
    return streams.extract_history_stream(spark, base_dir, keyed_dir(spark, "stream_extract_history", base_dir))


# --- added reviews ----------------------------------------------------------------------------------------------

def same_person_seats(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows whose two seats name the same text."""
    return hist.same_person_seats(load(spark, base_dir).history)


def roster_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned pair against the organisers' latest edit for every duty event of planned teams."""
    p = _planner(spark, base_dir, reuse=True)
    ids = p.event_ids.join(p.optimal_teams, "team_id", "left_semi")
    edited = edits.roster_seats_from_edits(p.t.schedule, p.t.roster_edits)
    return report.roster_changes(ids, p.seats, edited)


def over_cutoff_households(spark: SparkSession, base_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Profiled households left out of planning because their past count exceeds the cutoff."""
    return profile.over_cutoff_households(_planner(spark, base_dir, params=params).profile, params.cutoff)


def idle_candidates(spark: SparkSession, base_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Candidates eligible for no duty event of their team."""
    p = _planner(spark, base_dir, params=params)
    return pairs.idle_candidates(p.candidates, p.event_ids, p.eligible)
