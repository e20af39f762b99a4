"""Reference SQL (DuckDB) for the planning job's validation report."""

from rosterkit.operators.common_sql import end_min, start_min, with_

TEAM_VALIDATION_SQL = with_("duty_rows", "candidates", "masks") + f""",
dup_rows AS (
  SELECT team_id, count(*) AS n FROM (
    SELECT team_id, count(*) OVER (PARTITION BY team_id, parent_id) AS same_id,
                    count(*) OVER (PARTITION BY team_id, parent_name) AS same_name FROM households) x
  WHERE same_id > 1 OR same_name > 1 GROUP BY team_id),
bad_time AS (SELECT team_id, count(*) AS n FROM schedule WHERE {start_min()} IS NULL OR {end_min()} IS NULL GROUP BY team_id),
dup_events AS (
  SELECT team_id, sum(n) AS n FROM (SELECT team_id, event_id, count(*) AS n FROM duty_rows GROUP BY team_id, event_id
                                   HAVING count(*) > 1) x GROUP BY team_id),
overlong AS (SELECT team_id, count(*) AS n FROM duty_rows WHERE end_min - start_min > 180 GROUP BY team_id),
failed AS (
  SELECT team_id, 'duplicate_household' AS reason, n FROM dup_rows
  UNION ALL SELECT team_id, 'bad_time', n FROM bad_time
  UNION ALL SELECT team_id, 'duplicate_event_id', CAST(n AS BIGINT) FROM dup_events
  UNION ALL SELECT team_id, 'overlong_event', n FROM overlong)
SELECT team_id, reason, n FROM failed
UNION ALL
SELECT c.team_id, 'bad_day_prefs', count(*) FROM candidates c JOIN masks m USING (team_id, parent_id)
WHERE m.mask IS NULL AND c.team_id NOT IN (SELECT team_id FROM failed)
GROUP BY c.team_id"""
