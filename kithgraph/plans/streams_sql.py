"""DuckDB reference queries for the final results of the ``streams`` jobs, over the full logs."""

from kithgraph.plans.shared_sql import (
    AVERAGE_AGES,
    LINK_CHANGE_EVENTS,
    EXPORTED_LINKS,
    FINAL_LINKS,
    FINAL_PEOPLE,
    FRIENDS,
    MUTUAL,
    MUTUAL_PROFILES,
    STORED_LINKS,
    STORED_PEOPLE,
    TOP_TEN_PAIRS,
)

_ON_TIME = f"""{LINK_CHANGE_EVENTS}, on_time AS (
  SELECT event_id, user_id, friend_id, kind, timezone('UTC', event_at) AS happened_at
  FROM counted_events
  WHERE timezone('UTC', received_at) BETWEEN happened_at AND happened_at + INTERVAL 48 HOUR
)"""

STREAM_MUTUAL_FRIENDS = f"""
WITH {EXPORTED_LINKS}, {MUTUAL}
SELECT user_a, user_b, mutual_count, mutual_friends FROM mutual_pairs
"""

STREAM_FRIEND_COUNTS = f"""
WITH {FINAL_LINKS}, {FRIENDS}, named AS (
  SELECT user_id FROM counted_events UNION SELECT friend_id FROM counted_events
)
SELECT user_id,
       (SELECT count(*) FROM links l WHERE l.user_id = named.user_id AND friend_id <> l.user_id)
         AS lists_count,
       coalesce(friend_count, 0) AS friend_count
FROM named LEFT JOIN degrees USING (user_id)
"""

STREAM_TOP_MUTUAL_PAIRS = f"WITH {FINAL_LINKS}, {TOP_TEN_PAIRS} SELECT * FROM top_ten"

STREAM_FRIEND_AGES = f"""
WITH {STORED_LINKS}, {FINAL_PEOPLE}, {AVERAGE_AGES}
SELECT user_id, address, avg_friend_age FROM ranking
"""

STREAM_PAIR_REQUESTS = f"""
WITH {STORED_LINKS}, {STORED_PEOPLE}, {MUTUAL_PROFILES}
SELECT request_id, m.user_a, m.user_b, profiles
FROM pair_requests r JOIN mutual_profiles m
  ON m.user_a = least(r.user_a, r.user_b) AND m.user_b = greatest(r.user_a, r.user_b)
"""

STREAM_FRIEND_ACTIVITY = f"""
WITH {_ON_TIME}
SELECT date_trunc('hour', happened_at) AS hour_start, coalesce(state, '') AS state,
       count(*) FILTER (kind = 'add') AS add_count,
       count(*) FILTER (kind = 'remove') AS remove_count,
       count(DISTINCT user_id) AS user_count
FROM on_time LEFT JOIN profiles USING (user_id)
GROUP BY 1, 2
"""

STREAM_CONFIRMED_FRIENDSHIPS = f"""
WITH {_ON_TIME}, adds AS (SELECT * FROM on_time WHERE kind = 'add' AND user_id <> friend_id)
SELECT ask.event_id AS first_event_id, reply.event_id AS reply_event_id,
       ask.user_id, ask.friend_id, reply.happened_at AS confirmed_at
FROM adds ask JOIN adds reply ON reply.user_id = ask.friend_id AND reply.friend_id = ask.user_id
WHERE (ask.happened_at, ask.event_id) < (reply.happened_at, reply.event_id)
  AND reply.happened_at <= ask.happened_at + INTERVAL 24 HOUR
"""

STREAM_ADD_BURSTS = f"""
WITH {_ON_TIME}, marked AS (
  SELECT *, happened_at > lag(happened_at) OVER (PARTITION BY user_id ORDER BY happened_at)
              + INTERVAL 5 MINUTE AS follows_gap
  FROM on_time WHERE kind = 'add'
), numbered AS (
  SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY user_id ORDER BY happened_at) AS burst
  FROM marked
)
SELECT user_id, min(happened_at) AS first_at, max(happened_at) AS last_at,
       count(*) AS add_count, count(DISTINCT friend_id) AS target_count
FROM numbered GROUP BY user_id, burst HAVING count(*) >= 10
"""
