"""Next month's schedule: normalised slots, duty events, anchors and validation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.functions.calendar import HOLIDAY_CHAR, calendar_date, weekday_char
from rosterkit.functions.clock import end_minutes, format_clock, start_minutes
from rosterkit.functions.labels import label_flags
from rosterkit.operators.common import lookup
from rosterkit.sources.schemas import FLAG_COLUMNS

NORMALIZED_COLUMNS = [
    "team_id", "event_id", "year", "month", "day", "day_name", "start_min", "end_min", "duration_min",
    "place", "need_duty", "m_cat", "f_cat", *FLAG_COLUMNS,
]


def with_clock(schedule: DataFrame) -> DataFrame:
    """Adds start_min, end_min and duration_min (end minus start, negative past midnight)."""
    return schedule.withColumns({
        "start_min": start_minutes(F.col("time_range")),
        "end_min": end_minutes(F.col("time_range")),
    }).withColumn("duration_min", (F.col("end_min") - F.col("start_min")).cast("int"))


def normalize_schedule(schedule: DataFrame) -> DataFrame:
    """Every schedule row with its time range turned into minutes and the 31 working columns."""
    return with_clock(schedule).select(*NORMALIZED_COLUMNS)


def duty_event_rows(schedule: DataFrame, weekdays: DataFrame) -> DataFrame:
    """Rows needing duty whose day name is a known day type, with day_id (7 = holiday).

    Keeps time_range too, for the validation reports.  The day name must match exactly.
    """
    days = lookup(weekdays.select("day_name", "day_id"))
    return with_clock(schedule).filter(F.col("need_duty") == 1).join(days, "day_name")


def duty_events(schedule: DataFrame, weekdays: DataFrame) -> DataFrame:
    """Duty events: normalised columns plus the day id; repeated rows and ids kept."""
    return duty_event_rows(schedule, weekdays).select(*NORMALIZED_COLUMNS, "day_id")


def duty_event_ids(events: DataFrame) -> DataFrame:
    """Distinct (team_id, event_id) of the duty events."""
    return events.select("team_id", "event_id").distinct()


def unknown_day_events(schedule: DataFrame, weekdays: DataFrame) -> DataFrame:
    """Rows needing duty whose day name matches no day type, so planning would skip them."""
    days = lookup(weekdays.select("day_name"))
    return (
        schedule.filter(F.col("need_duty") == 1)
        .join(days, "day_name", "left_anti")
        .select("team_id", "event_id", "day_name")
    )


def duplicate_event_ids(events: DataFrame) -> DataFrame:
    """(team_id, event_id) carried by more than one duty event row."""
    return (
        events.groupBy("team_id", "event_id").agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def overlong_events(events: DataFrame, max_minutes: int = 180) -> DataFrame:
    """Duty event rows lasting more than ``max_minutes``; slots past midnight pass."""
    return events.filter(F.col("duration_min") > max_minutes).select(
        "team_id", "event_id", "time_range", "duration_min"
    )


def unparsable_times(schedule: DataFrame) -> DataFrame:
    """Rows of any kind whose time range gives no start or no end clock time."""
    return (
        with_clock(schedule)
        .filter(F.col("start_min").isNull() | F.col("end_min").isNull())
        .select("team_id", "event_id", "time_range")
    )


def anchor_dates(events: DataFrame) -> DataFrame:
    """Per team, the date of its duty event with the lowest id (earliest date on a tie)."""
    dated = events.withColumn("_date", calendar_date(F.col("year"), F.col("month"), F.col("day")))
    return (
        dated.filter(F.col("_date").isNotNull())
        .groupBy("team_id")
        .agg(F.min(F.struct("event_id", "_date")).alias("_first"))
        .select("team_id", F.col("_first._date").alias("anchor"))
    )


def split_long_slots(schedule: DataFrame, over_minutes: int = 240, grid: int = 30) -> DataFrame:
    """Halves slots longer than ``over_minutes`` at the midpoint rounded down to ``grid``."""
    timed = with_clock(schedule)
    long = F.col("duration_min") > over_minutes
    mid = (F.floor((F.col("start_min") + F.col("end_min")) / (2 * grid)) * grid).cast("int")
    parts = F.when(
        long,
        F.array(
            F.struct(F.lit(1).alias("part"), F.col("start_min").alias("s"), mid.alias("e")),
            F.struct(F.lit(2).alias("part"), mid.alias("s"), F.col("end_min").alias("e")),
        ),
    ).otherwise(F.array(F.struct(F.lit(1).alias("part"), F.col("start_min").alias("s"), F.col("end_min").alias("e"))))
    return timed.select("team_id", "event_id", F.explode(parts).alias("p")).select(
        "team_id", "event_id", F.col("p.part").cast("int").alias("part"),
        format_clock(F.col("p.s")).alias("start_time"), format_clock(F.col("p.e")).alias("end_time"),
    )


def day_name_check(schedule: DataFrame, holidays: DataFrame) -> DataFrame:
    """Rows whose written day name differs from the calendar's (祝 on public holidays)."""
    hol = lookup(holidays.select(F.col("holiday_date").alias("_date")).distinct().withColumn("_hol", F.lit(True)))
    dated = schedule.withColumn("_date", calendar_date(F.col("year"), F.col("month"), F.col("day")))
    checked = dated.join(hol, "_date", "left").withColumn(
        "expected",
        F.when(F.col("_date").isNull(), F.lit(None).cast("string"))
        .when(F.col("_hol"), F.lit(HOLIDAY_CHAR))
        .otherwise(weekday_char(F.col("_date"))),
    )
    differs = F.col("day_name").isNull() | F.col("expected").isNull() | (F.col("day_name") != F.col("expected"))
    return checked.filter(differs).select("team_id", "event_id", "year", "month", "day", "day_name", "expected")


def labels(schedule: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct non-null category labels of the schedule and the history."""
    def both_sides(df: DataFrame) -> DataFrame:
        return df.select(F.explode(F.array("m_cat", "f_cat")).alias("label"))

    return both_sides(schedule).unionByName(both_sides(history)).filter(F.col("label").isNotNull()).distinct()


def label_tier_flags(schedule: DataFrame, history: DataFrame) -> DataFrame:
    flags = label_flags("label", "x")
    return labels(schedule, history).select(
        "label", flags["x_und"].alias("und"), flags["x_mid"].alias("mid"), flags["x_top"].alias("top")
    )


def label_grade_flags(schedule: DataFrame, history: DataFrame) -> DataFrame:
    flags = label_flags("label", "x")
    return labels(schedule, history).select("label", *[flags[f"x_{g}"].alias(f"g{g}") for g in range(1, 7)])


def flag_label_mismatch(schedule: DataFrame) -> DataFrame:
    """(row, flag) pairs whose typed flag differs from what the row's label says."""
    derived = {**label_flags("m_cat", "m"), **label_flags("f_cat", "f")}
    cells = F.array(*[
        F.struct(F.lit(c).alias("flag"), F.col(c).alias("typed"), derived[c].alias("derived"))
        for c in FLAG_COLUMNS
    ])
    return (
        schedule.select("team_id", "event_id", F.inline(cells))
        .filter(F.col("typed").isNull() | (F.col("typed") != F.col("derived")))
        .select("team_id", "event_id", "flag", F.col("typed").cast("int"), F.col("derived").cast("int"))
    )
