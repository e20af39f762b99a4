"""Reference SQL (DuckDB) for pairs of events and households."""

from rosterkit.operators.common_sql import with_

CANDIDATE_PAIRS_SQL = with_("duty_ids", "candidates") + """
SELECT i.team_id, i.event_id, c.parent_id FROM duty_ids i JOIN candidates c USING (team_id)"""

CATEGORY_MATCH_PAIRS_SQL = with_("category_pairs") + "SELECT * FROM category_pairs"

WEEKDAY_MATCH_PAIRS_SQL = with_("weekday_pairs") + "SELECT * FROM weekday_pairs"

ELIGIBLE_PAIRS_SQL = with_("eligible") + "SELECT * FROM eligible"

ALL_CATEGORY_PAIRS_SQL = with_("eligible", "event_cats") + """
SELECT p.* FROM eligible p JOIN candidates c USING (team_id, parent_id)
WHERE c.all_cat_only <= 0 OR NOT EXISTS (
  SELECT 1 FROM event_cats e WHERE e.team_id = p.team_id AND e.event_id = p.event_id
    AND e.cat_name IN ('m_und', 'm_mid', 'm_top', 'f_und', 'f_mid', 'f_top') AND e.n = 0)"""

THIN_EVENTS_SQL = with_("eligible", "duty_ids") + """
SELECT i.team_id, i.event_id, count(p.parent_id) AS n_eligible
FROM duty_ids i LEFT JOIN eligible p USING (team_id, event_id)
GROUP BY i.team_id, i.event_id HAVING count(p.parent_id) < 2"""

TEAM_PLAN_SIZE_SQL = with_("eligible", "duty_ids") + """
SELECT i.team_id, i.events,
       coalesce(c.candidates, 0) AS candidates, coalesce(p.pairs, 0) AS pairs,
       2 * i.events AS seats_needed, 2 * coalesce(c.candidates, 0) AS seats_available
FROM (SELECT team_id, count(*) AS events FROM duty_ids GROUP BY team_id) i
LEFT JOIN (SELECT team_id, count(*) AS candidates FROM candidates GROUP BY team_id) c USING (team_id)
LEFT JOIN (SELECT team_id, count(*) AS pairs FROM eligible GROUP BY team_id) p USING (team_id)"""

IDLE_CANDIDATES_SQL = with_("eligible", "duty_ids") + """
SELECT c.team_id, c.parent_id, c.parent_name, c.prior_count FROM candidates c
WHERE c.team_id IN (SELECT team_id FROM duty_ids)
  AND NOT EXISTS (SELECT 1 FROM eligible e WHERE e.team_id = c.team_id AND e.parent_id = c.parent_id)"""
