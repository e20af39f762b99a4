"""Closing a planned month: its final roster becomes part of the duty history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.operators.edits import roster_seats_from_edits
from rosterkit.operators.history import EMPTY_SEAT
from rosterkit.sources.schemas import HISTORY

# Marks the rows a closing added with their month, written yyyymm; null for all other rows.
CLOSED_MONTH = "closed_month"


def close_month(history: DataFrame, schedule: DataFrame, edits: DataFrame) -> DataFrame:
    """The history with the duties of the edited roster added, and a ``closed_month`` column.

    Every history row stays, repeated rows included.  Each schedule row whose latest edit fills a seat
    adds a row: its own columns as typed, both seats as saved ('-' for none), and no note.  Where
    ``history`` is itself the result of a closing, rows added before for the scheduled months are
    replaced, so closing again with the same or with further edits gives what one closing would.
    """
    month = (F.col("year") * 100 + F.col("month")).cast("int")
    names = [f.name for f in HISTORY.fields]
    if CLOSED_MONTH in history.columns:
        again = schedule.select(month.alias(CLOSED_MONTH)).distinct()
        kept = history.join(again, CLOSED_MONTH, "left_anti").select(*names, CLOSED_MONTH)
    else:
        kept = history.select(*names, F.lit(None).cast("int").alias(CLOSED_MONTH))
    seat = lambda name: F.coalesce(name, F.lit(EMPTY_SEAT)).alias(name)
    served = roster_seats_from_edits(schedule, edits).select("team_id", "event_id", seat("duty1"), seat("duty2")).where(
        (F.col("duty1") != EMPTY_SEAT) | (F.col("duty2") != EMPTY_SEAT))
    added = schedule.join(served, ["team_id", "event_id"]).withColumn("note", F.lit(None).cast("string"))
    return kept.unionByName(added.select(*names, month.alias(CLOSED_MONTH)))


def reconcile_history(announced: DataFrame, recorded: DataFrame) -> DataFrame:
    """Dates and names whose number of announced duty seats differs from the number recorded.

    Both tables have the history's columns.  Seats are counted on each side before they meet.
    """
    def seats(rows: DataFrame, mine: str, other: str) -> DataFrame:
        return rows.select("team_id", "year", "month", "day", F.explode(F.array("duty1", "duty2")).alias("name")).where(
            F.col("name").isNotNull() & ~F.col("name").isin("", EMPTY_SEAT)).select(
            "*", F.lit(1).alias(mine), F.lit(0).alias(other))

    return seats(announced, "announced", "recorded").unionByName(seats(recorded, "recorded", "announced")).groupBy(
        "team_id", "year", "month", "day", "name").agg(
        F.sum("announced").alias("announced"), F.sum("recorded").alias("recorded")).where("announced <> recorded")


def duty_announcements(schedule: DataFrame, edits: DataFrame) -> DataFrame:
    """(team_id, text): each team's duty announcement, in the form the organisers post.

    Teams whose edited roster has no filled seat get none.  Values are copied as typed; an empty one, or
    '-', leaves out its line.  A team's blocks are those of its schedule, so they fit in one text.
    """
    def shown(value: F.Column) -> F.Column:
        return F.when(~value.isin("", EMPTY_SEAT), value)

    text = lambda name: shown(F.col(name).cast("string"))
    seats = F.concat_ws("、", text("duty1"), text("duty2"))
    date = F.concat(F.lit("💟 "), F.col("month"), F.lit("月"), F.col("day"), F.lit("日"),
                    F.coalesce(F.concat(F.lit("("), text("day_name"), F.lit(")")), F.lit("")))
    block = F.concat_ws(
        "\n", date, F.concat(F.lit("🕖 "), text("time_range")), F.concat(F.lit("🚹 "), text("m_cat")),
        F.concat(F.lit("🚺 "), text("f_cat")), F.concat(F.lit("🏫 "), text("place")),
        F.when(seats != "", F.concat(F.lit("お当番:"), seats)))
    rows = schedule.join(roster_seats_from_edits(schedule, edits), ["team_id", "event_id"], "left")
    blocks = F.array_sort(F.collect_list(F.struct("year", "month", "day", "event_id", block.alias("block"))))
    return rows.groupBy("team_id").agg(blocks.alias("_blocks"), F.max(seats != "").alias("_filled")).where("_filled").select(
        "team_id", F.array_join(F.col("_blocks.block"), "\n" + "➖" * 7 + "\n").alias("text"))
