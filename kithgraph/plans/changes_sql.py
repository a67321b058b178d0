"""DuckDB reference queries for the jobs in ``changes``."""

from kithgraph.plans.matching_sql import DUPLICATE_ACCOUNTS
from kithgraph.plans.shared_sql import (
    AVERAGE_AGES,
    LINK_CHANGE_EVENTS,
    LATEST_PROFILE_UPDATES,
    FINAL_LINKS,
    FINAL_PEOPLE,
    FRIENDS,
    VALIDATED_ADJACENCY,
    LISTED_LINKS,
    MUTUAL,
    STORED_LINKS,
    STORED_PEOPLE,
)

APPLY_FRIEND_EVENTS = f"""
WITH {FINAL_LINKS}
SELECT user_id, friend_id, timezone('UTC', listed_at) AS listed_at FROM timed_links
"""

UPSERT_PROFILES = f"WITH {FINAL_PEOPLE} SELECT * FROM people"

MERGE_ADJACENCY_EXPORT = f"""
WITH {VALIDATED_ADJACENCY}, stored AS (
  SELECT user_id, list_distinct(flatten(list(coalesce(friends, [])))) AS stored_ids
  FROM friend_lists GROUP BY user_id
), exported AS (
  SELECT user_id, list_distinct(flatten(list(friends))) AS exported_ids
  FROM judged_adjacency WHERE reason IS NULL GROUP BY user_id
), merged AS (
  SELECT *, coalesce(stored_ids, []) AS earlier, coalesce(exported_ids, stored_ids) AS later,
         len(list_distinct(earlier || later)) AS on_either
  FROM stored FULL JOIN exported USING (user_id)
)
SELECT user_id,
       CASE WHEN stored_ids IS NULL THEN 'inserted'
            WHEN exported_ids IS NULL THEN 'kept'
            WHEN list_sort(earlier) = list_sort(later) THEN 'unchanged'
            ELSE 'updated' END AS outcome,
       len(later) AS friend_count,
       on_either - len(earlier) AS added_count,
       on_either - len(later) AS removed_count
FROM merged
"""

REFRESH_MUTUAL_COUNTS = f"""
SELECT user_a, user_b, earlier.mutual_count AS old_count, later.mutual_count AS new_count
FROM (WITH {STORED_LINKS}, {MUTUAL} SELECT * FROM mutual_pairs) earlier
FULL JOIN (WITH {FINAL_LINKS}, {MUTUAL} SELECT * FROM mutual_pairs) later USING (user_a, user_b)
WHERE old_count IS DISTINCT FROM new_count
"""

REFRESH_FRIEND_AGES = f"""
SELECT user_id, earlier.avg_friend_age AS old_avg, later.avg_friend_age AS new_avg
FROM (WITH {STORED_LINKS}, {STORED_PEOPLE}, {AVERAGE_AGES} SELECT * FROM averages) earlier
FULL JOIN (WITH {FINAL_LINKS}, {FINAL_PEOPLE}, {AVERAGE_AGES} SELECT * FROM averages) later
  USING (user_id)
WHERE old_avg IS DISTINCT FROM new_avg
"""

ERASE_DELETED_USERS = f"""
WITH {LATEST_PROFILE_UPDATES}, erased AS (
  SELECT user_id FROM deciding_updates WHERE is_deleted
), edge_ends AS (
  SELECT user_id AS id FROM friend_edges
  UNION ALL SELECT friend_id FROM friend_edges WHERE friend_id <> user_id
), entries AS (
  SELECT unnest(friends) AS id FROM friend_lists ANTI JOIN erased USING (user_id)
)
SELECT user_id,
       (SELECT count(*) FROM profiles p WHERE p.user_id = erased.user_id) AS profile_rows,
       (SELECT count(*) FROM edge_ends WHERE id = erased.user_id) AS edge_rows,
       (SELECT count(*) FROM friend_lists l WHERE l.user_id = erased.user_id) AS list_rows,
       (SELECT count(*) FROM entries WHERE id = erased.user_id) AS list_entries
FROM erased
"""

PROFILE_ADDRESS_HISTORY = """
WITH versions AS (
  SELECT user_id, timezone('UTC', changed_at) AS valid_from, is_deleted, street, city, state
  FROM profile_updates
  QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY update_id DESC) = 1
  UNION ALL
  SELECT user_id, NULL, false, street, city, state FROM profiles
), turns AS (
  SELECT * FROM versions
  WINDOW by_time AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)
  QUALIFY is_deleted
    OR lag(is_deleted, 1, true) OVER by_time
    OR street IS DISTINCT FROM lag(street) OVER by_time
    OR city IS DISTINCT FROM lag(city) OVER by_time
    OR state IS DISTINCT FROM lag(state) OVER by_time
), ended AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from NULLS FIRST) AS valid_to
  FROM turns
)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY valid_from NULLS FIRST) AS INT)
         AS period,
       street, city, state, valid_from, valid_to
FROM ended WHERE NOT is_deleted
"""

FRIENDSHIP_CHANGES = f"""
WITH later AS (WITH {STORED_LINKS}, {FRIENDS} SELECT * FROM pairs),
{LISTED_LINKS}, {FRIENDS}, changed AS (
  SELECT *, 'formed' AS outcome FROM (FROM later EXCEPT FROM pairs)
  UNION ALL SELECT *, 'ended' FROM (FROM pairs EXCEPT FROM later)
)
SELECT user_a, user_b, outcome, count(a.friend_id) AS earlier_mutual_count
FROM changed
LEFT JOIN links b ON b.user_id = user_b
LEFT JOIN links a ON a.user_id = user_a AND a.friend_id = b.friend_id
GROUP BY ALL
"""

DAILY_FRIENDSHIP_TOTALS = f"""
WITH {STORED_LINKS}, {LINK_CHANGE_EVENTS}, states AS (
  SELECT user_id, friend_id, CAST(timezone('UTC', event_at) AS DATE) AS since, event_at, event_id,
         kind = 'add' AS is_listed
  FROM counted_events
  UNION ALL SELECT user_id, friend_id, NULL, NULL, NULL, true FROM links
), calendar AS (
  SELECT CAST(unnest(generate_series(min(since), max(since), INTERVAL 1 DAY)) AS DATE) AS day
  FROM states
), listed AS (
  SELECT day, user_id, friend_id
  FROM (SELECT day FROM calendar UNION SELECT day - 1 FROM calendar)
  JOIN states ON since IS NULL OR since <= day
  GROUP BY ALL
  HAVING first(is_listed ORDER BY event_at DESC NULLS LAST, event_id DESC)
), friends AS (
  SELECT day, least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b
  FROM listed GROUP BY ALL HAVING count(*) = 2
), compared AS (
  SELECT day, today.user_a IS NOT NULL AS is_now, yesterday.user_a IS NOT NULL AS was_before
  FROM friends today
  FULL JOIN (SELECT day + 1 AS day, user_a, user_b FROM friends) yesterday
    USING (day, user_a, user_b)
)
SELECT day, count(*) FILTER (is_now) AS friendship_count,
       count(*) FILTER (is_now AND NOT was_before) AS formed_count,
       count(*) FILTER (was_before AND NOT is_now) AS ended_count
FROM calendar LEFT JOIN compared USING (day)
GROUP BY day
"""

MERGE_DUPLICATE_ACCOUNTS = f"""
WITH RECURSIVE matches AS ({DUPLICATE_ACCOUNTS}), steps AS (
  SELECT user_a, user_b FROM matches UNION SELECT user_b, user_a FROM matches
), chains AS (
  SELECT * FROM steps
  UNION
  SELECT chains.user_a, steps.user_b FROM chains JOIN steps ON steps.user_a = chains.user_b
), survivors AS (
  SELECT user_a AS id, min(user_b) AS survivor FROM chains GROUP BY ALL
), renamed AS (
  SELECT coalesce(a.survivor, user_id) AS lister, coalesce(b.survivor, friend_id) AS listed, e.*
  FROM friend_edges e
  LEFT JOIN survivors a ON a.id = user_id LEFT JOIN survivors b ON b.id = friend_id
)
SELECT lister AS user_id, listed AS friend_id, timezone('UTC', min(listed_at)) AS listed_at,
       count(DISTINCT (renamed.user_id, renamed.friend_id)) AS source_count
FROM renamed WHERE lister <> listed OR renamed.user_id = renamed.friend_id
GROUP BY lister, listed
"""
