"""Accepted day types of a household as an eight-bit mask (0 Sunday ... 6 Saturday, 7 holiday)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterkit.functions.text import strip_ws

DAY_TYPES = 8


def bit(i: Column) -> Column:
    """The integer with only bit ``i`` set."""
    return F.pow(F.lit(2), i).cast("int")


def day_mask(day_prefs: Column) -> Column:
    """Bit mask of the ids in a comma list; null when empty or any item is not an id 0-7."""
    items = F.transform(F.split(day_prefs, ","), lambda s: strip_ws(s))
    valid = F.forall(items, lambda s: s.rlike(r"^\+?0*[0-7]$"))
    ids = F.array_distinct(F.transform(items, lambda s: s.try_cast("int")))
    mask = F.aggregate(ids, F.lit(0), lambda acc, i: acc.bitwiseOR(bit(i)))
    return F.when(day_prefs.isNotNull() & (day_prefs != "") & valid, mask).cast("int")


def has_days(mask: Column, required: Column) -> Column:
    """True when every bit of ``required`` is set in ``mask``; null mask matches nothing."""
    return mask.isNotNull() & (mask.bitwiseAND(required) == required)
