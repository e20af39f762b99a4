"""Reference SQL (DuckDB) for closing a month, call lists and written announcements."""

from rosterkit.operators.common_sql import with_
from rosterkit.operators.edits_sql import EDITED, LATEST

CLOSE_MONTH_SQL = "WITH " + LATEST + """
SELECT team_id, year, month, day, day_name, time_range, m_cat, f_cat, place, duty1, duty2, note FROM history
UNION ALL
SELECT s.team_id, s.year, s.month, s.day, s.day_name, s.time_range, s.m_cat, s.f_cat, s.place,
       coalesce(l.duty1, '-'), coalesce(l.duty2, '-'), NULL
FROM schedule s JOIN latest l USING (team_id, event_id)
WHERE coalesce(l.duty1, '-') <> '-' OR coalesce(l.duty2, '-') <> '-'"""

WRITE_ANNOUNCEMENTS_SQL = "WITH " + LATEST + """,
rows AS (
  SELECT s.*, CASE WHEN l.duty1 NOT IN ('', '-') THEN l.duty1 END AS d1, CASE WHEN l.duty2 NOT IN ('', '-') THEN l.duty2 END AS d2
  FROM schedule s LEFT JOIN latest l USING (team_id, event_id)),
blocks AS (
  SELECT team_id, year, month, day, event_id, d1, d2, concat_ws(chr(10),
    '💟 ' || month || '月' || day || '日' || CASE WHEN day_name NOT IN ('', '-') THEN '(' || day_name || ')' ELSE '' END,
    CASE WHEN time_range NOT IN ('', '-') THEN '🕖 ' || time_range END,
    CASE WHEN m_cat NOT IN ('', '-') THEN '🚹 ' || m_cat END,
    CASE WHEN f_cat NOT IN ('', '-') THEN '🚺 ' || f_cat END,
    CASE WHEN place NOT IN ('', '-') THEN '🏫 ' || place END,
    CASE WHEN coalesce(d1, d2) IS NOT NULL THEN 'お当番:' || concat_ws('、', d1, d2) END) AS block
  FROM rows)
SELECT team_id, string_agg(block, chr(10) || '➖➖➖➖➖➖➖' || chr(10) ORDER BY year, month, day, event_id, block) AS text
FROM blocks GROUP BY team_id HAVING count(coalesce(d1, d2)) > 0"""

STANDBY_HOUSEHOLDS_SQL = EDITED.replace(with_("duty_ids", "ambiguous"), with_("eligible", "duty_ids", "ambiguous")) + """
, years AS (SELECT team_id, parent_id, coalesce(2024 - year(joined_date), 0) AS y FROM households),
there AS (SELECT h.team_id, h.event_id, sum(y) AS y FROM held h JOIN years USING (team_id, parent_id) GROUP BY h.team_id, h.event_id),
duties AS (SELECT team_id, parent_id, count(*) AS n FROM held GROUP BY team_id, parent_id),
able AS (
  SELECT e.team_id, e.event_id, c.parent_id, c.parent_name, c.prior_count + coalesce(d.n, 0) AS load
  FROM eligible e JOIN audited a USING (team_id, event_id)
  JOIN candidates c ON c.team_id = e.team_id AND c.parent_id = e.parent_id
  JOIN years w ON w.team_id = e.team_id AND w.parent_id = e.parent_id
  LEFT JOIN duties d ON d.team_id = e.team_id AND d.parent_id = e.parent_id
  LEFT JOIN there t ON t.team_id = e.team_id AND t.event_id = e.event_id
  WHERE coalesce(d.n, 0) <= 1 AND w.y + coalesce(t.y, 0) >= 1
    AND NOT EXISTS (SELECT 1 FROM held h WHERE h.team_id = e.team_id AND h.event_id = e.event_id AND h.parent_id = e.parent_id))
SELECT * FROM (
  SELECT team_id, event_id, CAST(row_number() OVER (PARTITION BY team_id, event_id ORDER BY load, parent_id) AS INTEGER) AS pos,
         parent_id, parent_name, load FROM able) x WHERE pos <= 3"""
