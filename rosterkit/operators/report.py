"""Rosters and load reports built from an assignment table (team_id, event_id, parent_id)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.functions.clock import format_clock
from rosterkit.operators.schedule import with_clock

EMPTY_SEAT = "-"


def pivot_seats(assigned: DataFrame, households: DataFrame) -> DataFrame:
    """Per assigned event, the lower parent_id's name as duty1 and the higher one's as duty2."""
    names = households.select("team_id", "parent_id", "parent_name")
    return (
        assigned.join(names, ["team_id", "parent_id"])
        .groupBy("team_id", "event_id")
        .agg(F.min_by("parent_name", "parent_id").alias("duty1"), F.max_by("parent_name", "parent_id").alias("duty2"))
    )


def load_totals(candidates: DataFrame, assigned: DataFrame, teams: DataFrame) -> DataFrame:
    """Per candidate of the given teams: duties assigned now and the cumulative total."""
    per = assigned.groupBy("team_id", "parent_id").agg(F.count(F.lit(1)).alias("assigned"))
    return (
        candidates.join(teams.select("team_id"), "team_id", "left_semi")
        .join(per, ["team_id", "parent_id"], "left")
        .select(
            "team_id", "parent_id", "prior_count",
            F.coalesce("assigned", F.lit(0)).alias("assigned"),
            (F.col("prior_count") + F.coalesce("assigned", F.lit(0))).alias("total"),
        )
    )


def load_extremes(totals: DataFrame) -> DataFrame:
    """Highest and lowest cumulative load among each team's candidates, idle ones included."""
    return totals.groupBy("team_id").agg(F.max("total").alias("max_load"), F.min("total").alias("min_load"))


def load_report(profile: DataFrame, assigned: DataFrame, teams: DataFrame) -> DataFrame:
    """Count before and after the period for every profiled household of the given teams."""
    per = assigned.groupBy("team_id", "parent_id").agg(F.count(F.lit(1)).alias("_new"))
    after = F.col("prior_count") + F.coalesce("_new", F.lit(0))
    return (
        profile.join(teams.select("team_id"), "team_id", "left_semi")
        .join(per, ["team_id", "parent_id"], "left")
        .select(
            "team_id", "parent_id", "parent_name",
            F.col("prior_count").alias("prev_count"),
            after.alias("this_count"),
            (after - F.col("prior_count")).alias("delta"),
        )
    )


def roster(schedule: DataFrame, seats: DataFrame) -> DataFrame:
    """Every schedule row with clock times and the two names on its event ('-' when none).

    ``seats`` holds (team_id, event_id, duty1, duty2), one row per event id.
    """
    timed = with_clock(schedule)
    return timed.join(seats, ["team_id", "event_id"], "left").select(
        "team_id", "event_id", "month", "day", "day_name",
        format_clock(F.col("start_min")).alias("start_time"),
        format_clock(F.col("end_min")).alias("end_time"),
        F.col("duration_min").alias("duration"),
        "place", "m_cat", "f_cat",
        F.coalesce("duty1", F.lit(EMPTY_SEAT)).alias("duty1"),
        F.coalesce("duty2", F.lit(EMPTY_SEAT)).alias("duty2"),
    )


def roster_changes(event_ids: DataFrame, planned: DataFrame, edited: DataFrame) -> DataFrame:
    """Per duty event: the planned pair, the pair of the latest hand edit, and whether they differ.

    ``planned`` and ``edited`` hold (team_id, event_id, duty1, duty2); a missing pair shows
    '-'.  Pairs are compared as sets, so swapped seats are not a change.
    """
    def seats(df: DataFrame, prefix: str) -> DataFrame:
        return df.select("team_id", "event_id", F.col("duty1").alias(f"{prefix}1"), F.col("duty2").alias(f"{prefix}2"))

    joined = event_ids.join(seats(planned, "planned"), ["team_id", "event_id"], "left").join(
        seats(edited, "edited"), ["team_id", "event_id"], "left")
    shown = {c: F.coalesce(c, F.lit(EMPTY_SEAT)) for c in ("planned1", "planned2", "edited1", "edited2")}
    same = F.array_sort(F.array(shown["planned1"], shown["planned2"])) == F.array_sort(
        F.array(shown["edited1"], shown["edited2"]))
    return joined.select("team_id", "event_id", *[v.alias(k) for k, v in shown.items()], (~same).alias("changed"))


def households_by_load(df: DataFrame, count_col: str, descending: bool = False, name: str = "pos") -> DataFrame:
    """Numbers each team's households by a count (ties by parent_id), as organisers read them.

    A team's households are few (its sheet), so one window per team is safe.
    """
    order = F.col(count_col).desc() if descending else F.col(count_col).asc()
    w = Window.partitionBy("team_id").orderBy(order, F.col("parent_id"))
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def append_rosters(*parts: DataFrame) -> DataFrame:
    """Stacks roster tables by column name (UNION ALL), e.g. rosters planned in batches of teams."""
    if not parts:
        raise ValueError("no roster to append")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
