"""Reference SQL (DuckDB) for the history operators."""

from rosterkit.operators.common_sql import with_

SEAT_ROWS_SQL = """
SELECT team_id, year, month, day, 1 AS seat, duty1 AS name FROM history
UNION ALL SELECT team_id, year, month, day, 2, duty2 FROM history"""

DUTY_COUNTS_SQL = with_("counts") + "SELECT team_id, parent_id, prior_count FROM counts"

HISTORY_DUTY_COUNTS_SQL = with_("counts") + """
SELECT a.team_id, a.parent_id, a.parent_name, coalesce(c.prior_count, 0) AS prior_count,
       CAST(row_number() OVER (PARTITION BY a.team_id ORDER BY coalesce(c.prior_count, 0), a.parent_id) AS INTEGER) AS pos
FROM active a LEFT JOIN counts c USING (team_id, parent_id)
WHERE a.team_id NOT IN (SELECT team_id FROM ambiguous)"""

UNMATCHED_DUTY_NAMES_SQL = with_("seats") + """
SELECT team_id, name, count(*) AS seats FROM seats s
WHERE NOT EXISTS (SELECT 1 FROM households h WHERE h.team_id = s.team_id AND h.parent_name = s.name)
GROUP BY team_id, name"""

FISCAL_YEAR_DUTY_COUNTS_SQL = with_("ambiguous") + """
, fs AS (
  SELECT team_id, CASE WHEN month >= 4 THEN year ELSE year - 1 END AS fiscal_year, duty1 AS name FROM history
  UNION ALL SELECT team_id, CASE WHEN month >= 4 THEN year ELSE year - 1 END, duty2 FROM history)
SELECT h.team_id, h.parent_id, CAST(fs.fiscal_year AS INTEGER) AS fiscal_year, count(*) AS seats
FROM fs JOIN households h ON h.team_id = fs.team_id AND h.parent_name = fs.name
WHERE fs.name <> '-' AND h.team_id NOT IN (SELECT team_id FROM ambiguous)
GROUP BY h.team_id, h.parent_id, fs.fiscal_year"""

HISTORY_WITH_IDS_SQL = """
SELECT h.*, a.parent_id AS duty1_id, b.parent_id AS duty2_id
FROM history h
LEFT JOIN households a ON a.team_id = h.team_id AND a.parent_name = h.duty1
LEFT JOIN households b ON b.team_id = h.team_id AND b.parent_name = h.duty2"""

DUTIES_BY_DATE_COUNTS_SQL = with_("seats") + """
SELECT team_id, count(*) AS n FROM seats GROUP BY team_id"""

SAME_PERSON_SEATS_SQL = """
SELECT team_id, year, month, day, time_range, duty1 AS name FROM history
WHERE duty1 IS NOT NULL AND duty1 <> '-' AND duty1 = duty2"""

STREAM_DUTY_COUNTS_SQL = with_("seats") + "SELECT team_id, name, count(*) AS seats FROM seats GROUP BY team_id, name"
