"""Reference SQL (DuckDB dialect) for the generic timeline jobs over ``events``."""

EVENT_MILESTONES_SQL = """
WITH lv AS (SELECT user_id, max(ts) AS lv FROM events WHERE event_type = 'view' GROUP BY user_id)
SELECT e.user_id, e.event_type, min(e.ts) AS first_ts, max(e.ts) AS last_ts, count(*) AS n_events,
       min(CASE WHEN e.ts > lv.lv THEN e.ts END) AS first_after_last_view
FROM events e LEFT JOIN lv ON e.user_id IS NOT DISTINCT FROM lv.user_id
GROUP BY e.user_id, e.event_type
"""

EVENT_FIRST_CROSSING_SQL = """
WITH e AS (SELECT event_id, user_id, CAST(ts AS DATE) AS d, value FROM events WHERE value IS NOT NULL),
g AS (
  SELECT user_id, bool_or(value >= 195) AS reached,
         CASE WHEN bool_or(value >= 195 AND d IS NULL) THEN NULL ELSE min(CASE WHEN value >= 195 THEN d END) END AS first_day,
         max(value) AS max_value
  FROM e GROUP BY user_id
),
f AS (SELECT user_id, d, arg_min(value, (event_id, value)) AS v FROM e WHERE d IS NOT NULL GROUP BY user_id, d)
SELECT g.user_id, g.reached, g.first_day, f.v AS value_at_crossing, g.max_value
FROM g LEFT JOIN f ON g.user_id IS NOT DISTINCT FROM f.user_id AND f.d = g.first_day
"""
