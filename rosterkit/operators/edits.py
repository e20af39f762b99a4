"""Hand-edited rosters: the latest saved edit per event, and audits of the edited roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.functions.calendar import calendar_date
from rosterkit.operators.common import without_teams

KEY = ["team_id", "event_id"]


# Sorts after every real edit time when negated times are compared.
_NO_TIME = 2 ** 63 - 1


def winning_order() -> F.Column:
    """A struct whose minimum is a key's winning edit: the newest, then the smallest
    (duty1, duty2) in code-point order, null seats last, rows without a time last."""
    newest_first = F.coalesce(-F.unix_micros(F.col("edited_at")), F.lit(_NO_TIME))
    return F.struct(
        newest_first.alias("t"),
        F.col("duty1").isNull().alias("n1"), F.col("duty1").alias("duty1"),
        F.col("duty2").isNull().alias("n2"), F.col("duty2").alias("duty2"),
        F.col("edited_at").alias("edited_at"),
    )


def latest_edits(edits: DataFrame) -> DataFrame:
    """One edit per (team_id, event_id): the greatest edited_at, ties to the smallest seats.

    A single minimum per key, so partial aggregation combines a key's edits on every
    executor before the shuffle however many edits one key has.
    """
    won = edits.groupBy(*KEY).agg(F.min(winning_order()).alias("_w"))
    return won.select(*KEY, F.col("_w.duty1").alias("duty1"), F.col("_w.duty2").alias("duty2"),
                      F.col("_w.edited_at").alias("edited_at"))


def schedule_keys(schedule: DataFrame) -> DataFrame:
    return schedule.select(*KEY).distinct()


def empty_roster(keys: DataFrame) -> DataFrame:
    """One row per scheduled (team_id, event_id) with no seats and no edit time."""
    return keys.select(
        *KEY, F.lit(None).cast("string").alias("duty1"), F.lit(None).cast("string").alias("duty2"),
        F.lit(None).cast("timestamp").alias("edited_at"),
    )


def merge_edits(current: DataFrame, new_edits: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upserts edits into a keyed roster table; returns (table, rejected edits).

    Each key keeps its latest edit (greatest edited_at, ties to the smallest seats), so
    merging the same edits again, in any order or split into any batches, changes nothing.
    Edits for keys outside ``keys`` are rejected.
    """
    cols = [*KEY, "duty1", "duty2", "edited_at"]
    edits_ = new_edits.select(*cols)
    accepted = edits_.join(keys, KEY, "left_semi")
    rejected = edits_.join(keys, KEY, "left_anti")
    table = latest_edits(current.select(*cols).join(keys, KEY, "left_semi").unionByName(accepted))
    return table, rejected


def roster_seats_from_edits(schedule: DataFrame, edits: DataFrame) -> DataFrame:
    """(team_id, event_id, duty1, duty2) of the latest edit of every scheduled event."""
    return latest_edits(edits.join(schedule_keys(schedule), KEY, "left_semi")).select(*KEY, "duty1", "duty2")


def edited_roster(event_ids: DataFrame, edits: DataFrame, households: DataFrame,
                  ambiguous: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edited roster as (seats, audited event ids).

    Audited event ids are the duty event ids of teams with at least one edit, except teams
    whose sheet repeats an id or a name.  Seats are (team_id, event_id, seat, parent_id) from
    each audited event's latest edit; events without an edit have none.  A seat resolves to
    the household whose name equals it exactly; '-', null and unknown text resolve to null.
    """
    edited_teams = edits.select("team_id").distinct()
    ids = without_teams(event_ids.join(edited_teams, "team_id", "left_semi"), ambiguous)
    latest = latest_edits(edits.join(ids, KEY, "left_semi"))
    seats = latest.select(*KEY, F.inline(F.array(
        F.struct(F.lit(1).alias("seat"), F.col("duty1").alias("name")),
        F.struct(F.lit(2).alias("seat"), F.col("duty2").alias("name")),
    )))
    names = households.select("team_id", F.col("parent_name").alias("name"), "parent_id")
    return seats.join(names, ["team_id", "name"], "left").select(*KEY, "seat", "parent_id"), ids


def resolved_pairs(seats: DataFrame) -> DataFrame:
    """Distinct (team_id, event_id, parent_id) held in the edited roster."""
    return seats.filter(F.col("parent_id").isNotNull()).select(*KEY, "parent_id").distinct()


def audit_headcount(seats: DataFrame, ids: DataFrame, seats_per_event: int = 2) -> DataFrame:
    counts = resolved_pairs(seats).groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_households"))
    return (
        ids.join(counts, KEY, "left")
        .select(*KEY, F.coalesce("n_households", F.lit(0)).alias("n_households"))
        .filter(F.col("n_households") != seats_per_event)
    )


def audit_period_cap(seats: DataFrame, cap: int = 2) -> DataFrame:
    return (
        resolved_pairs(seats).groupBy("team_id", "parent_id").agg(F.count(F.lit(1)).alias("n_events"))
        .filter(F.col("n_events") > cap)
    )


def audit_experience(seats: DataFrame, tenure: DataFrame) -> DataFrame:
    """Events held by two distinct households whose years of membership sum below 1 (or null)."""
    pairs = resolved_pairs(seats)
    two = pairs.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n")).filter("_n = 2").drop("_n")
    years = tenure.select("team_id", "parent_id", "tenure_years")
    summed = (
        pairs.join(two, KEY, "left_semi").join(years, ["team_id", "parent_id"], "left")
        .groupBy(*KEY).agg(
            F.when(F.count("tenure_years") == 2, F.sum("tenure_years")).cast("int").alias("tenure_sum")
        )
    )
    return summed.filter(F.col("tenure_sum").isNull() | (F.col("tenure_sum") < 1))


def audit_eligibility(seats: DataFrame, eligible: DataFrame) -> DataFrame:
    return resolved_pairs(seats).join(eligible, [*KEY, "parent_id"], "left_anti")


def audit_same_day(seats: DataFrame, events: DataFrame) -> DataFrame:
    dates = (
        events.select(*KEY, calendar_date(F.col("year"), F.col("month"), F.col("day")).alias("event_date"))
        .filter(F.col("event_date").isNotNull()).distinct()
    )
    return (
        resolved_pairs(seats).join(dates, KEY)
        .groupBy("team_id", "parent_id", "event_date").agg(F.count(F.lit(1)).alias("n_events"))
        .filter(F.col("n_events") >= 2)
    )


def standby_households(seats: DataFrame, ids: DataFrame, eligible: DataFrame, candidates: DataFrame,
                       tenure: DataFrame, most: int = 3, period_cap: int = 2) -> DataFrame:
    """The ``most`` least-loaded households that could step in at each audited event.

    One may if the pair is eligible, it isn't on duty there, it has a duty to spare, and its years of
    membership with those of whoever is on duty there sum to at least 1.  Load is past duties plus those
    of the edited roster; ties go to the lower id.  The ranking keeps ``most`` rows per event in every task
    before any shuffle, however many households qualify.
    """
    on_duty = resolved_pairs(seats)
    years = F.coalesce(F.col("tenure_years"), F.lit(0))
    of_event = on_duty.join(tenure.select("team_id", "parent_id", "tenure_years"), ["team_id", "parent_id"], "left").groupBy(
        *KEY).agg(F.sum(years).alias("_years_there"))
    duties = on_duty.groupBy("team_id", "parent_id").agg(F.count(F.lit(1)).alias("_duties"))
    free = candidates.join(duties, ["team_id", "parent_id"], "left").withColumn(
        "_duties", F.coalesce("_duties", F.lit(0))).where(F.col("_duties") < period_cap).select(
        "team_id", "parent_id", "parent_name", years.alias("_years"), (F.col("prior_count") + F.col("_duties")).alias("load"))
    able = (
        eligible.join(ids, KEY, "left_semi").join(on_duty, [*KEY, "parent_id"], "left_anti")
        .join(free, ["team_id", "parent_id"]).join(of_event, KEY, "left")
        .where(F.col("_years") + F.coalesce("_years_there", F.lit(0)) >= 1)
    )
    order = Window.partitionBy(*KEY).orderBy("load", "parent_id")
    return able.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= most).select(
        *KEY, "pos", "parent_id", "parent_name", "load")
