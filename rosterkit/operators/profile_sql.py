"""Reference SQL (DuckDB) for profiles and category matrices."""

from rosterkit.operators.common_sql import FLAGS, with_

HOUSEHOLD_PROFILE_SQL = with_("profile") + f"""
SELECT team_id, parent_id, parent_name, staff, joined_date, {", ".join(FLAGS)}, all_cat_only, prior_count, tenure_years
FROM profile"""

ROSTER_CANDIDATES_SQL = with_("candidates") + """
SELECT team_id, parent_id, parent_name, prior_count, tenure_years FROM candidates"""

PRIOR_LOAD_EXTREMES_SQL = with_("candidates") + """
SELECT team_id, count(*) AS n_candidates, max(prior_count) AS max_prior, min(prior_count) AS min_prior
FROM candidates GROUP BY team_id"""

HOUSEHOLD_CATEGORIES_SQL = with_("household_cats") + "SELECT team_id, parent_id, cat_name, n FROM household_cats"

EVENT_CATEGORIES_SQL = with_("event_cats") + "SELECT team_id, event_id, cat_name, n FROM event_cats"

OVER_CUTOFF_HOUSEHOLDS_SQL = with_("profile") + """
SELECT team_id, parent_id, parent_name, prior_count FROM profile WHERE prior_count > 8"""
