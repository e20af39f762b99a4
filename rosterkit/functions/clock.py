"""Clock times written as ``H:MM`` and time ranges written as ``start~end``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterkit.functions.text import strip_ws

_CLOCK = r"^([0-9]{1,2}):([0-9]{2})$"


def clock_minutes(piece: Column) -> Column:
    """Minutes since midnight of a trimmed ``H:MM`` or ``HH:MM`` text; null otherwise."""
    t = strip_ws(piece)
    hour = F.regexp_extract(t, _CLOCK, 1)
    minute = F.regexp_extract(t, _CLOCK, 2)
    ok = (hour != "") & (hour.cast("int") <= 23) & (minute.cast("int") <= 59)
    return F.when(ok, hour.cast("int") * 60 + minute.cast("int")).cast("int")


def range_piece(time_range: Column, i: int) -> Column:
    """The i-th piece of a time range split at '~'; null when missing."""
    return F.get(F.split(time_range, "~"), i)


def start_minutes(time_range: Column) -> Column:
    return clock_minutes(range_piece(time_range, 0))


def end_minutes(time_range: Column) -> Column:
    return clock_minutes(range_piece(time_range, 1))


def format_clock(minutes: Column) -> Column:
    """Zero-padded ``HH:MM``; null stays null."""
    return F.when(
        minutes.isNotNull(),
        F.format_string("%02d:%02d", F.floor(minutes / 60).cast("int"), F.pmod(minutes, F.lit(60))),
    )
