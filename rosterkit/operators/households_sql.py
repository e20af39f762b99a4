"""Reference SQL (DuckDB) for the household operators."""

from rosterkit.operators.common_sql import FLAGS, with_

DUPLICATE_HOUSEHOLDS_SQL = """
SELECT team_id, 'parent_id' AS kind, CAST(parent_id AS VARCHAR) AS value, count(*) AS n
FROM households GROUP BY team_id, parent_id HAVING count(*) > 1
UNION ALL
SELECT team_id, 'parent_name', parent_name, count(*) FROM households GROUP BY team_id, parent_name HAVING count(*) > 1"""

ACTIVE_HOUSEHOLDS_SQL = with_("active") + """
SELECT team_id, parent_id, parent_name, staff, joined_date, day_prefs, all_cat_only, anchor FROM active"""

RECENT_JOINERS_SQL = with_("anchors") + """
SELECT h.team_id, h.parent_id, h.parent_name, h.joined_date, CAST(a.anchor - h.joined_date AS INTEGER) AS days_before
FROM households h JOIN anchors a USING (team_id)
WHERE h.staff = 0 AND h.joined_date IS NOT NULL AND a.anchor - h.joined_date <= 90"""

HOUSEHOLD_TENURE_SQL = """
SELECT team_id, parent_id, joined_date,
       CAST(CASE WHEN month(joined_date) >= 4 THEN year(joined_date) ELSE year(joined_date) - 1 END AS INTEGER) AS join_fiscal_year,
       CAST(2024 - year(joined_date) AS INTEGER) AS tenure_years
FROM households"""

DAY_MASKS_SQL = with_("masks") + "SELECT team_id, parent_id, day_prefs, mask FROM masks"

HOUSEHOLD_MEMBERS_SQL = """
SELECT h.team_id, h.parent_id, h.parent_name, m.gender, m.category, m.grade
FROM households h JOIN members m USING (team_id, parent_id)"""

MEMBER_FLAGS_SQL = with_("mflags") + "SELECT * FROM mflags"

HOUSEHOLD_FLAGS_SQL = with_("hflags") + f"""
SELECT team_id, parent_id, parent_name, {", ".join(FLAGS)}, all_cat_only FROM hflags"""
