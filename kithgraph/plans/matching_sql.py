"""DuckDB reference queries for the exact (non-approximate) jobs in ``matching``."""

from kithgraph.plans.shared_sql import FRIENDS, STORED_LINKS

FRIEND_SUGGESTIONS = f"""
WITH {STORED_LINKS}, {FRIENDS}, candidates AS (
  SELECT own.user_id, other.user_id AS friend_id, count(*) AS common_count
  FROM ties own JOIN ties other ON own.friend_id = other.friend_id AND own.user_id <> other.user_id
  GROUP BY own.user_id, other.user_id
  HAVING count(*) >= 2
)
SELECT user_id, friend_id AS candidate_id,
       CAST(row_number() OVER (
         PARTITION BY user_id ORDER BY common_count DESC, friend_id) AS INT) AS position,
       common_count
FROM candidates ANTI JOIN links USING (user_id, friend_id)
QUALIFY position <= 10
"""

SCORE_SUGGESTED_PAIRS = f"""
WITH {STORED_LINKS}, {FRIENDS}, shown AS (
  SELECT * FROM suggestion_feedback WHERE user_id <> candidate_id
), common AS (
  SELECT suggestion_id, count(*) AS shared, sum(1 / ln(friend_count)) AS weight
  FROM (
    SELECT suggestion_id, friend_id
    FROM (SELECT suggestion_id, unnest([user_id, candidate_id]) AS user_id FROM shown)
    JOIN ties USING (user_id)
    GROUP BY ALL HAVING count(*) = 2
  ) JOIN degrees ON user_id = friend_id
  GROUP BY suggestion_id
), sized AS (
  SELECT suggestion_id, coalesce(shared, 0) AS common_count, coalesce(weight, 0) AS adamic_adar,
         coalesce(a.friend_count, 0) AS size_a, coalesce(b.friend_count, 0) AS size_b
  FROM shown
  LEFT JOIN common USING (suggestion_id)
  LEFT JOIN degrees a ON a.user_id = shown.user_id
  LEFT JOIN degrees b ON b.user_id = candidate_id
)
SELECT suggestion_id, common_count,
       common_count / greatest(size_a + size_b - common_count, 1) AS jaccard,
       adamic_adar, size_a * size_b AS degree_product
FROM sized
"""

ACCEPTANCE_BY_COMMON_FRIENDS = f"""
SELECT common_count, count(*) AS shown_count, count(accepted) AS answered_count,
       count(*) FILTER (accepted) AS accepted_count, avg(CAST(accepted AS INT)) AS acceptance_rate
FROM ({SCORE_SUGGESTED_PAIRS}) JOIN suggestion_feedback USING (suggestion_id)
GROUP BY common_count
"""

LIST_SIMILARITIES = f"""
WITH {STORED_LINKS}, sized AS (
  SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM links
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_count,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.friend_id = b.friend_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING count(*) >= 3
"""

SIMILAR_FRIEND_LISTS = f"SELECT * FROM ({LIST_SIMILARITIES}) WHERE similarity >= 0.5"

DUPLICATE_ACCOUNTS = f"""
WITH {STORED_LINKS}, entries AS (
  SELECT user_id, friend_id, lower(trim(name, ' ')) AS plain_name, dob
  FROM profiles JOIN links USING (user_id)
)
SELECT a.user_id AS user_a, b.user_id AS user_b, dob, count(*) AS shared_count
FROM entries a JOIN entries b USING (plain_name, dob, friend_id)
WHERE a.user_id < b.user_id AND plain_name <> ''
GROUP BY ALL HAVING count(*) >= 2
"""

STRANGER_LISTERS = """
WITH links AS (
  SELECT DISTINCT user_id, friend_id FROM friend_edges WHERE user_id <> friend_id
), flagged AS (
  SELECT l.user_id, count(*) AS listed_count, count(back.user_id) AS returned_count
  FROM links l LEFT JOIN links back ON back.user_id = l.friend_id AND back.friend_id = l.user_id
  GROUP BY l.user_id
  HAVING listed_count >= 10 AND 2 * returned_count < listed_count
), acquainted AS (
  SELECT l.user_id, count(DISTINCT l.friend_id) AS acquaintances
  FROM (SELECT * FROM links SEMI JOIN flagged USING (user_id)) l
  JOIN links theirs ON theirs.user_id = l.friend_id
  SEMI JOIN links own ON own.user_id = l.user_id AND own.friend_id = theirs.friend_id
  GROUP BY l.user_id
)
SELECT user_id, listed_count, returned_count, coalesce(acquaintances, 0) AS with_mutual_count
FROM flagged LEFT JOIN acquainted USING (user_id)
"""
