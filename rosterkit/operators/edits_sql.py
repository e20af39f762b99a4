"""Reference SQL (DuckDB) for hand-edited rosters and their audits."""

from rosterkit.operators.common_sql import end_min, real_date, start_min, with_

LATEST = """
latest AS (
  SELECT team_id, event_id, duty1, duty2, edited_at FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id, event_id
                                 ORDER BY edited_at DESC, duty1 ASC NULLS LAST, duty2 ASC NULLS LAST) AS rn
    FROM roster_edits) x WHERE rn = 1)"""


def _hhmm(x: str) -> str:
    return f"CASE WHEN {x} IS NOT NULL THEN printf('%02d:%02d', {x} // 60, {x} % 60) END"


ROSTER_FROM_EDITS_SQL = "WITH " + LATEST + f""",
t AS (SELECT *, {start_min()} AS s, {end_min()} AS e FROM schedule)
SELECT t.team_id, t.event_id, t.month, t.day, t.day_name, {_hhmm('t.s')} AS start_time, {_hhmm('t.e')} AS end_time,
       CAST(t.e - t.s AS INTEGER) AS duration, t.place, t.m_cat, t.f_cat,
       coalesce(l.duty1, '-') AS duty1, coalesce(l.duty2, '-') AS duty2
FROM t LEFT JOIN latest l USING (team_id, event_id)"""

EDITED = with_("duty_ids", "ambiguous") + ", " + LATEST + """,
audited AS (SELECT * FROM duty_ids WHERE team_id IN (SELECT team_id FROM roster_edits)
                                     AND team_id NOT IN (SELECT team_id FROM ambiguous)),
seat_text AS (
  SELECT a.team_id, a.event_id, l.duty1 AS name FROM audited a JOIN latest l USING (team_id, event_id)
  UNION ALL
  SELECT a.team_id, a.event_id, l.duty2 FROM audited a JOIN latest l USING (team_id, event_id)),
held AS (SELECT DISTINCT s.team_id, s.event_id, h.parent_id
         FROM seat_text s JOIN households h ON h.team_id = s.team_id AND h.parent_name = s.name)
"""

AUDIT_HEADCOUNT_SQL = EDITED + """
SELECT a.team_id, a.event_id, count(h.parent_id) AS n_households
FROM audited a LEFT JOIN held h USING (team_id, event_id)
GROUP BY a.team_id, a.event_id HAVING count(h.parent_id) <> 2"""

AUDIT_PERIOD_CAP_SQL = EDITED + """
SELECT team_id, parent_id, count(*) AS n_events FROM held GROUP BY team_id, parent_id HAVING count(*) > 2"""

AUDIT_EXPERIENCE_SQL = EDITED + """
, two AS (SELECT team_id, event_id FROM held GROUP BY team_id, event_id HAVING count(*) = 2)
SELECT h.team_id, h.event_id,
       CAST(CASE WHEN count(t.tenure_years) = 2 THEN sum(t.tenure_years) END AS INTEGER) AS tenure_sum
FROM held h JOIN two USING (team_id, event_id)
LEFT JOIN (SELECT team_id, parent_id, 2024 - year(joined_date) AS tenure_years FROM households) t USING (team_id, parent_id)
GROUP BY h.team_id, h.event_id
HAVING CASE WHEN count(t.tenure_years) = 2 THEN sum(t.tenure_years) END IS NULL
    OR CASE WHEN count(t.tenure_years) = 2 THEN sum(t.tenure_years) END < 1"""

AUDIT_ELIGIBILITY_SQL = EDITED.replace(with_("duty_ids", "ambiguous"), with_("eligible", "duty_ids", "ambiguous")) + """
SELECT * FROM held EXCEPT SELECT * FROM eligible"""

AUDIT_SAME_DAY_SQL = EDITED + f"""
, dates AS (SELECT DISTINCT team_id, event_id, {real_date()} AS event_date FROM duty_rows WHERE {real_date()} IS NOT NULL)
SELECT h.team_id, h.parent_id, d.event_date, count(*) AS n_events
FROM held h JOIN dates d USING (team_id, event_id)
GROUP BY h.team_id, h.parent_id, d.event_date HAVING count(*) >= 2"""

_STRING_ROSTER = ["day_name", "start_time", "end_time", "place", "m_cat", "f_cat", "duty1", "duty2"]

EXPORT_ROSTER_CSV_SQL = "WITH r AS (" + ROSTER_FROM_EDITS_SQL + ")\nSELECT " + ", ".join(
    f"NULLIF({c}, '') AS {c}" if c in _STRING_ROSTER else c
    for c in ["team_id", "event_id", "month", "day", "day_name", "start_time", "end_time", "duration", "place",
              "m_cat", "f_cat", "duty1", "duty2"]) + " FROM r"

APPLY_ROSTER_EDITS_SQL = "WITH " + LATEST + """
SELECT k.team_id, k.event_id, l.duty1, l.duty2, l.edited_at
FROM (SELECT DISTINCT team_id, event_id FROM schedule) k LEFT JOIN latest l USING (team_id, event_id)"""

STREAM_ROSTER_EDITS_SQL = APPLY_ROSTER_EDITS_SQL
