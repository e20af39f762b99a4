"""Reference SQL (DuckDB) for the schedule operators."""

from rosterkit.operators.common_sql import FLAGS, end_min, real_date, start_min, with_

_FLAG_LIST = ", ".join(FLAGS)

NORMALIZE_SCHEDULE_SQL = f"""
SELECT team_id, event_id, year, month, day, day_name, start_min, end_min,
       CAST(end_min - start_min AS INTEGER) AS duration_min, place, need_duty, m_cat, f_cat, {_FLAG_LIST}
FROM (SELECT *, {start_min()} AS start_min, {end_min()} AS end_min FROM schedule) s"""

DUTY_EVENTS_SQL = with_("duty_rows") + f"""
SELECT team_id, event_id, year, month, day, day_name, start_min, end_min,
       CAST(end_min - start_min AS INTEGER) AS duration_min, place, need_duty, m_cat, f_cat, {_FLAG_LIST}, day_id
FROM duty_rows"""

UNKNOWN_DAY_EVENTS_SQL = """
SELECT team_id, event_id, day_name FROM schedule
WHERE need_duty = 1 AND (day_name IS NULL OR day_name NOT IN (SELECT day_name FROM weekdays))"""

DUPLICATE_EVENT_IDS_SQL = with_("duty_rows") + """
SELECT team_id, event_id, count(*) AS n FROM duty_rows GROUP BY team_id, event_id HAVING count(*) > 1"""

OVERLONG_EVENTS_SQL = with_("duty_rows") + """
SELECT team_id, event_id, time_range, CAST(end_min - start_min AS INTEGER) AS duration_min
FROM duty_rows WHERE end_min - start_min > 180"""

UNPARSABLE_TIMES_SQL = f"""
SELECT team_id, event_id, time_range FROM schedule WHERE {start_min()} IS NULL OR {end_min()} IS NULL"""

ANCHOR_DATES_SQL = with_("anchors") + "SELECT team_id, anchor FROM anchors"

SPLIT_LONG_SLOTS_SQL = f"""
WITH t AS (SELECT team_id, event_id, {start_min()} AS s, {end_min()} AS e FROM schedule),
parts AS (
  SELECT team_id, event_id, 1 AS part, s, CASE WHEN e - s > 240 THEN 30 * floor((s + e) / 60) ELSE e END AS e FROM t
  UNION ALL
  SELECT team_id, event_id, 2, 30 * floor((s + e) / 60), e FROM t WHERE e - s > 240)
SELECT team_id, event_id, part,
  CASE WHEN s IS NOT NULL THEN printf('%02d:%02d', CAST(s AS INTEGER) // 60, CAST(s AS INTEGER) % 60) END AS start_time,
  CASE WHEN e IS NOT NULL THEN printf('%02d:%02d', CAST(e AS INTEGER) // 60, CAST(e AS INTEGER) % 60) END AS end_time
FROM parts"""

DAY_NAME_CHECK_SQL = f"""
WITH d AS (SELECT *, {real_date()} AS dt FROM schedule),
e AS (SELECT d.*, CASE WHEN dt IS NULL THEN NULL
                       WHEN dt IN (SELECT holiday_date FROM holidays) THEN '祝'
                       ELSE ['日','月','火','水','木','金','土'][dayofweek(dt) + 1] END AS expected FROM d)
SELECT team_id, event_id, year, month, day, day_name, expected FROM e
WHERE day_name IS NULL OR expected IS NULL OR day_name <> expected"""

_LABELS = """
labels AS (
  SELECT DISTINCT label FROM (
    SELECT m_cat AS label FROM schedule UNION ALL SELECT f_cat FROM schedule
    UNION ALL SELECT m_cat FROM history UNION ALL SELECT f_cat FROM history) x
  WHERE label IS NOT NULL)"""


def _tier_sql(label: str, word: str) -> str:
    return f"CAST(coalesce(contains({label}, '{word}') OR contains({label}, '全カテ'), false) AS INTEGER)"


def _grade_sql(label: str, g: int) -> str:
    above = "regexp_extract(p, '([0-9])[^0-9]*以上', 1)"
    below = "regexp_extract(p, '([0-9])[^0-9]*以下', 1)"
    lo = "regexp_extract(p, '([0-9])[~〜～]([0-9])', 1)"
    hi = "regexp_extract(p, '([0-9])[~〜～]([0-9])', 2)"
    rule = (
        f"NOT contains(p, 'TO応援') AND contains(p, '年') AND CASE"
        f" WHEN contains(p, '以上') THEN {above} <> '' AND TRY_CAST({above} AS INTEGER) BETWEEN 1 AND {g}"
        f" WHEN contains(p, '以下') THEN {below} <> '' AND TRY_CAST({below} AS INTEGER) BETWEEN {g} AND 6"
        f" WHEN {lo} <> '' THEN TRY_CAST({lo} AS INTEGER) <= {g} AND TRY_CAST({hi} AS INTEGER) BETWEEN {g} AND 6"
        f" ELSE contains(p, '{g}') END"
    )
    return (f"CAST(coalesce(NOT contains({label}, '全カテ') AND "
            f"list_bool_or(list_transform(string_split({label}, '+'), lambda p: {rule})), false) AS INTEGER)")


_TIERS = {"und": "アンダー", "mid": "ミドル", "top": "トップ"}

LABEL_TIER_FLAGS_SQL = "WITH " + _LABELS + "\nSELECT label, " + ", ".join(
    f"{_tier_sql('label', w)} AS {k}" for k, w in _TIERS.items()) + " FROM labels"

LABEL_GRADE_FLAGS_SQL = "WITH " + _LABELS + "\nSELECT label, " + ", ".join(
    f"{_grade_sql('label', g)} AS g{g}" for g in range(1, 7)) + " FROM labels"


def _derived(side: str, flag: str) -> str:
    label = f"{side}_cat"
    return _tier_sql(label, _TIERS[flag]) if flag in _TIERS else _grade_sql(label, int(flag))


FLAG_LABEL_MISMATCH_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT team_id, event_id, '{c}' AS flag, {c} AS typed, {_derived(*c.split('_'))} AS derived FROM schedule"
    for c in FLAGS) + ") x WHERE typed IS NULL OR typed <> derived"

PUBLISH_SCHEDULE_RECORDS_SQL = "SELECT DISTINCT * FROM schedule"

STAGE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ["households", "members", "schedule", "history", "weekdays", "categories"])
