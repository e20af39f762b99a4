"""Declared schemas of the team tables.  Jobs read with these and never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

FLAG_COLUMNS = [f"{side}_{c}" for side in ("m", "f") for c in ("und", "mid", "top", "1", "2", "3", "4", "5", "6")]
TIER_COLUMNS = [c for c in FLAG_COLUMNS if c.split("_")[1] in ("und", "mid", "top")]


def _schema(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


L, I, S, D, TS = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.TimestampType()

HOUSEHOLDS = _schema([
    ("team_id", L), ("parent_id", L), ("parent_name", S), ("staff", I), ("joined_date", D),
    ("day_prefs", S), ("all_cat_only", I),
])
MEMBERS = _schema([("team_id", L), ("parent_id", L), ("gender", I), ("category", I), ("grade", I)])
SCHEDULE = _schema([
    ("team_id", L), ("event_id", L), ("year", I), ("month", I), ("day", I), ("day_name", S),
    ("time_range", S), ("place", S), ("need_duty", I), ("m_cat", S), ("f_cat", S),
] + [(c, I) for c in FLAG_COLUMNS])
HISTORY = _schema([
    ("team_id", L), ("year", I), ("month", I), ("day", I), ("day_name", S), ("time_range", S),
    ("m_cat", S), ("f_cat", S), ("place", S), ("duty1", S), ("duty2", S), ("note", S),
])
MESSAGES = _schema([
    ("message_id", L), ("team_id", L), ("kind", S), ("year", I), ("posted_at", TS), ("text", S),
])
ROSTER_EDITS = _schema([("team_id", L), ("event_id", L), ("duty1", S), ("duty2", S), ("edited_at", TS)])
WEEKDAYS = _schema([("day_id", I), ("day_name", S)])
CATEGORIES = _schema([("cat_name", S)])
HOLIDAYS = _schema([("holiday_date", D)])

TABLES: dict[str, T.StructType] = {
    "households": HOUSEHOLDS,
    "members": MEMBERS,
    "schedule": SCHEDULE,
    "history": HISTORY,
    "messages": MESSAGES,
    "roster_edits": ROSTER_EDITS,
    "weekdays": WEEKDAYS,
    "categories": CATEGORIES,
    "holidays": HOLIDAYS,
}

ROSTER = _schema([
    ("team_id", L), ("event_id", L), ("month", I), ("day", I), ("day_name", S), ("start_time", S),
    ("end_time", S), ("duration", I), ("place", S), ("m_cat", S), ("f_cat", S), ("duty1", S), ("duty2", S),
])
EDITED_ROSTER = _schema([("team_id", L), ("event_id", L), ("duty1", S), ("duty2", S), ("edited_at", TS)])


def ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
