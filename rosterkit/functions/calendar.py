"""Calendar rules: real dates, weekdays and the April-to-March fiscal year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday characters as the team chats write them, Sunday first.
WEEKDAY_CHARS = ["日", "月", "火", "水", "木", "金", "土"]
HOLIDAY_CHAR = "祝"


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date of year/month/day, or null when the numbers form no real date."""
    return F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd")


def fiscal_year(d: Column) -> Column:
    """Year in which the April-to-March fiscal year containing ``d`` began."""
    return F.year(F.add_months(d, -3))


def fiscal_year_of(d: dt.date) -> int:
    return d.year if d.month >= 4 else d.year - 1


def tenure_years(joined_date: Column, as_of: dt.date) -> Column:
    """Fiscal year of ``as_of`` minus the calendar year of joining (can be -1 on purpose)."""
    return (F.lit(fiscal_year_of(as_of)) - F.year(joined_date)).cast("int")


def weekday_char(d: Column) -> Column:
    """One-character weekday of a date, Sunday = 日."""
    return F.element_at(F.array(*[F.lit(c) for c in WEEKDAY_CHARS]), F.dayofweek(d))
