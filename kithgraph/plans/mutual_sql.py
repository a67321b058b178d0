"""DuckDB reference queries for the jobs in ``mutual``."""

from kithgraph.plans.shared_sql import (
    MUTUAL,
    MUTUAL_PROFILES,
    STORED_LINKS,
    STORED_PEOPLE,
    TOP_TEN_PAIRS,
)

MUTUAL_FRIENDS = f"""
WITH {STORED_LINKS}, {MUTUAL}
SELECT user_a, user_b, mutual_friends FROM mutual_pairs
"""

MUTUAL_FRIEND_COUNTS = f"""
WITH {STORED_LINKS}, {MUTUAL}, sizes AS (SELECT user_id, count(*) AS size FROM links GROUP BY ALL)
SELECT user_a, user_b, a.size AS size_a, b.size AS size_b, mutual_count,
       mutual_count / (a.size + b.size - mutual_count) AS overlap
FROM mutual_pairs JOIN sizes a ON a.user_id = user_a JOIN sizes b ON b.user_id = user_b
"""

TOP_MUTUAL_PAIRS = f"WITH {STORED_LINKS}, {TOP_TEN_PAIRS} SELECT * FROM top_ten"

ALL_PAIRS_MUTUAL_PROFILES = f"""
WITH {STORED_LINKS}, {STORED_PEOPLE}, {MUTUAL_PROFILES} SELECT * FROM mutual_profiles
"""

CLOSEST_FRIENDS_PER_USER = f"""
WITH {STORED_LINKS}, {MUTUAL}, chosen AS (
  SELECT user_id, friend_id, mutual_count,
         row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, friend_id) AS place
  FROM ties JOIN mutual_pairs
    ON user_a = least(user_id, friend_id) AND user_b = greatest(user_id, friend_id)
  QUALIFY place <= 3
)
SELECT c.user_id, c.friend_id, CAST(c.place AS INT) AS position, c.mutual_count,
       back.user_id IS NOT NULL AS is_returned
FROM chosen c LEFT JOIN chosen back ON back.user_id = c.friend_id AND back.friend_id = c.user_id
"""

TOP_MUTUAL_PAIRS_PER_STATE = f"""
WITH {STORED_LINKS}, {MUTUAL}
SELECT a.state,
       CAST(row_number() OVER (
         PARTITION BY a.state ORDER BY mutual_count DESC, user_a, user_b) AS INT) AS position,
       user_a, user_b, a.name AS name_a, b.name AS name_b, mutual_count
FROM mutual_pairs JOIN profiles a ON a.user_id = user_a JOIN profiles b ON b.user_id = user_b
WHERE a.state = b.state AND a.state <> ''
QUALIFY position <= 10
"""

CLOSENESS_BY_MUTUAL_COUNT = f"""
WITH {STORED_LINKS}, {MUTUAL}
SELECT mutual_count, count(*) AS pair_count,
       avg(CAST(a.state = b.state AND a.city = b.city AS INT))
         FILTER ('' NOT IN (a.state, a.city, b.state, b.city)) AS same_city_share,
       avg(abs(a.dob - b.dob)) / 365 AS mean_age_gap
FROM mutual_pairs
LEFT JOIN profiles a ON a.user_id = user_a
LEFT JOIN profiles b ON b.user_id = user_b
GROUP BY mutual_count
"""
