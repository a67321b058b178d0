"""DuckDB reference queries for the jobs in ``requests``."""

from kithgraph.plans.shared_sql import (
    ADDRESS,
    AS_OF,
    LINK_CHANGE_EVENTS,
    FRIENDS,
    LISTED_LINKS,
    MUTUAL_PROFILES,
    NAME_CITY,
    STORED_LINKS,
    STORED_PEOPLE,
)

ANSWER_PAIR_REQUESTS = f"""
WITH {STORED_LINKS}, {STORED_PEOPLE}, {MUTUAL_PROFILES}
SELECT request_id,
       CASE WHEN r.user_a IS NULL OR r.user_b IS NULL OR r.user_a = r.user_b THEN 'invalid'
            WHEN m.mutual_count IS NULL THEN 'not_friends'
            WHEN m.mutual_count = 0 THEN 'no_mutual'
            ELSE 'ok' END AS status,
       m.mutual_count, p.profiles
FROM pair_requests r
LEFT JOIN mutual_pairs m
  ON m.user_a = least(r.user_a, r.user_b) AND m.user_b = greatest(r.user_a, r.user_b)
LEFT JOIN mutual_profiles p ON p.user_a = m.user_a AND p.user_b = m.user_b
"""

MUTUAL_COUNTS_AT_REQUEST_TIME = f"""
WITH {STORED_LINKS}, {LINK_CHANGE_EVENTS}, states AS (
  SELECT user_id, friend_id, event_at, event_id, kind = 'add' AS is_listed FROM counted_events
  UNION ALL SELECT user_id, friend_id, NULL, NULL, true FROM links
), asked AS (
  SELECT * FROM pair_requests WHERE user_a <> user_b
), listed AS (
  SELECT request_id, user_id, friend_id
  FROM (SELECT request_id, requested_at, unnest([user_a, user_b]) AS user_id FROM asked)
  JOIN states USING (user_id)
  WHERE event_at IS NULL OR event_at <= requested_at
  GROUP BY ALL
  HAVING first(is_listed ORDER BY event_at DESC NULLS LAST, event_id DESC)
), listers AS (
  SELECT request_id, friend_id, count(*) AS listers, bool_or(user_id <> friend_id) AS by_other
  FROM listed GROUP BY ALL
)
SELECT request_id,
       count(*) FILTER (by_other AND friend_id IN (user_a, user_b)) = 2 AS were_friends,
       count(*) FILTER (listers = 2) AS mutual_count
FROM asked LEFT JOIN listers USING (request_id)
GROUP BY request_id
"""

REQUEST_CONNECTION_DEGREE = f"""
WITH {STORED_LINKS}, {FRIENDS}, one_step AS (
  SELECT request_id, user_b, friend_id AS first_id
  FROM pair_requests JOIN ties ON user_id = user_a
), two_steps AS (
  SELECT request_id, min(first_id) AS introducer_id
  FROM one_step JOIN ties ON user_id = first_id AND friend_id = user_b
  GROUP BY request_id
), three_steps AS (
  SELECT request_id
  FROM (SELECT * FROM one_step ANTI JOIN two_steps USING (request_id)) s
  JOIN ties middle ON middle.user_id = first_id
  SEMI JOIN ties closing ON closing.user_id = middle.friend_id AND closing.friend_id = s.user_b
), measured AS (
  SELECT request_id, introducer_id,
         CASE WHEN user_a = user_b THEN 0
              WHEN request_id IN (SELECT request_id FROM one_step WHERE first_id = user_b) THEN 1
              WHEN introducer_id IS NOT NULL THEN 2
              WHEN request_id IN (SELECT request_id FROM three_steps) THEN 3 END AS degree
  FROM pair_requests LEFT JOIN two_steps USING (request_id)
)
SELECT request_id, degree, CASE WHEN degree = 2 THEN introducer_id END AS introducer_id
FROM measured
"""

REQUESTED_FRIEND_LISTS = f"""
WITH {LISTED_LINKS}, details AS (
  SELECT user_id AS friend_id, {NAME_CITY} AS name_city, {ADDRESS} AS address, dob FROM profiles
)
SELECT user_id, friend_id, name_city, address, coalesce({AS_OF} - dob, 0) * 86400000 AS age_ms
FROM links LEFT JOIN details USING (friend_id)
WHERE user_id IN (SELECT user_a FROM pair_requests UNION SELECT user_b FROM pair_requests)
"""
