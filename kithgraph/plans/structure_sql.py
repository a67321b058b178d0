"""DuckDB reference queries for the jobs in ``structure`` that can be expressed in SQL."""

from kithgraph.plans.shared_sql import FRIENDS, STORED_LINKS, TRIANGLES

_USERS = """users AS (
  SELECT user_id FROM friend_edges UNION SELECT friend_id FROM links
)"""

_SUPPORTS = """supports AS (
  SELECT user_id, friend_id, count(corner) AS support
  FROM ties LEFT JOIN (
    SELECT user_a, user_b, user_c AS corner FROM triangles
    UNION ALL SELECT user_a, user_c, user_b FROM triangles
    UNION ALL SELECT user_b, user_c, user_a FROM triangles
  ) ON user_a = least(user_id, friend_id) AND user_b = greatest(user_id, friend_id)
  GROUP BY ALL
)"""


def _component_labels_cte(users_table: str, edges_table: str) -> str:
    return f"""labels(user_id, label) USING KEY (user_id) AS (
  SELECT DISTINCT user_id, user_id FROM {users_table}
  UNION ALL
  SELECT t.friend_id, min(changed.label)
  FROM labels changed
  JOIN {edges_table} t ON t.user_id = changed.user_id
  JOIN recurring.labels held ON held.user_id = t.friend_id
  WHERE changed.label < held.label
  GROUP BY t.friend_id
)"""


GRAPH_SUMMARY = f"""
WITH {STORED_LINKS}, {TRIANGLES}, {_USERS}
SELECT (SELECT count(*) FROM users) AS user_count,
       (SELECT count(*) FROM links) AS link_count,
       (SELECT count(*) FROM links WHERE user_id = friend_id) AS self_link_count,
       (SELECT count(*) FROM (FROM links EXCEPT SELECT friend_id, user_id FROM links))
         AS one_way_count,
       (SELECT count(*) FROM pairs) AS friendship_count,
       (SELECT coalesce(max(friend_count), 0) FROM degrees) AS max_friend_count,
       (SELECT count(*) FROM triangles) AS triangle_count,
       3 * (SELECT count(*) FROM triangles)
         / (SELECT nullif(sum(friend_count * (friend_count - 1) // 2), 0) FROM degrees)
         AS transitivity
"""

FRIEND_COUNT_DISTRIBUTION = f"""
WITH {STORED_LINKS}, {FRIENDS}, per_user AS (
  SELECT count(*) AS friend_count, avg(degrees.friend_count) AS neighbor_friends
  FROM ties JOIN degrees ON degrees.user_id = friend_id
  GROUP BY ties.user_id
)
SELECT friend_count, count(*) AS user_count,
       sum(count(*)) OVER (ORDER BY friend_count DESC) / sum(count(*)) OVER () AS share_at_least,
       avg(neighbor_friends) AS mean_neighbor_friends,
       count(*) FILTER (neighbor_friends > friend_count) AS outnumbered_count
FROM per_user GROUP BY friend_count
"""

STATE_FRIENDSHIP_MATRIX = f"""
WITH {STORED_LINKS}, {FRIENDS}, residents AS (
  SELECT user_id, state, count(*) OVER (PARTITION BY state) AS population
  FROM profiles WHERE state <> ''
)
SELECT least(a.state, b.state) AS state_a, greatest(a.state, b.state) AS state_b,
       count(*) AS friendship_count,
       count(*) / any_value(CASE WHEN a.state = b.state THEN a.population * (a.population - 1) / 2
                                 ELSE a.population * b.population END) AS connectedness
FROM pairs JOIN residents a ON a.user_id = user_a JOIN residents b ON b.user_id = user_b
GROUP BY state_a, state_b
"""

LIST_TRIANGLES = f"WITH {STORED_LINKS}, {TRIANGLES} SELECT * FROM triangles"

USER_CLUSTERING = f"""
WITH {STORED_LINKS}, {TRIANGLES}, {_SUPPORTS}
SELECT user_id, count(*) AS friend_count, CAST(sum(support) // 2 AS BIGINT) AS triangle_count,
       triangle_count / greatest(count(*) * (count(*) - 1) / 2, 1) AS clustering,
       count(*) FILTER (support = 0) AS bridge_count
FROM supports GROUP BY user_id
"""

TRIADIC_CLOSURE_BY_MONTH = """
WITH dated AS (
  SELECT user_id, friend_id, min(listed_at) AS listed_at
  FROM friend_edges WHERE user_id <> friend_id AND listed_at IS NOT NULL
  GROUP BY ALL
), ties AS (
  SELECT l.user_id, l.friend_id, greatest(l.listed_at, back.listed_at) AS started_at
  FROM dated l JOIN dated back ON back.user_id = l.friend_id AND back.friend_id = l.user_id
), closing AS (
  SELECT DISTINCT t.user_id, t.friend_id, true AS closes
  FROM ties t
  JOIN ties a ON a.user_id = t.user_id AND a.started_at < t.started_at
  SEMI JOIN ties b
    ON b.user_id = t.friend_id AND b.friend_id = a.friend_id AND b.started_at < t.started_at
  WHERE t.user_id > t.friend_id
)
SELECT CAST(date_trunc('month', timezone('UTC', started_at)) AS DATE) AS month,
       count(*) AS new_count, count(closes) AS closing_count,
       count(closes) / count(*) AS closing_share
FROM ties LEFT JOIN closing USING (user_id, friend_id)
WHERE user_id > friend_id
GROUP BY month
"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {STORED_LINKS}, {FRIENDS}, {_USERS}, {_component_labels_cte("users", "ties")}
SELECT user_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size
FROM labels
"""

CLOSE_KNIT_GROUPS = f"""
WITH RECURSIVE {STORED_LINKS}, {TRIANGLES}, {_SUPPORTS}, strong AS (
  SELECT s.user_id, s.friend_id
  FROM supports s JOIN degrees a ON a.user_id = s.user_id JOIN degrees b ON b.user_id = friend_id
  WHERE 2 * (support + 2) >= a.friend_count + b.friend_count - support
), {_component_labels_cte("strong", "strong")}
SELECT user_id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size, strong_count
FROM labels JOIN (SELECT user_id, count(*) AS strong_count FROM strong GROUP BY ALL) USING (user_id)
"""

DEGREES_OF_SEPARATION = f"""
WITH RECURSIVE {STORED_LINKS}, {FRIENDS}, reached(user_id, hops, via_id) USING KEY (user_id) AS (
  SELECT min(user_id), 0, CAST(NULL AS BIGINT) FROM ties HAVING count(*) > 0
  UNION ALL
  SELECT friend_id, min(hops) + 1, min(ties.user_id)
  FROM reached JOIN ties ON ties.user_id = reached.user_id
  ANTI JOIN recurring.reached seen ON seen.user_id = friend_id
  GROUP BY friend_id
)
SELECT * FROM reached
"""

SPLIT_FRIENDS_INTO_CIRCLES = f"""
WITH RECURSIVE {STORED_LINKS}, {FRIENDS}, acquainted AS (
  SELECT own.user_id, own.friend_id, theirs.friend_id AS other_id
  FROM ties own JOIN ties theirs ON theirs.user_id = own.friend_id
  SEMI JOIN ties third ON third.user_id = own.user_id AND third.friend_id = theirs.friend_id
), circles(user_id, friend_id, circle_id) USING KEY (user_id, friend_id) AS (
  SELECT user_id, friend_id, friend_id FROM ties
  UNION ALL
  SELECT step.user_id, step.other_id, min(offer.circle_id)
  FROM circles offer
  JOIN acquainted step ON step.user_id = offer.user_id AND step.friend_id = offer.friend_id
  JOIN recurring.circles held ON held.user_id = step.user_id AND held.friend_id = step.other_id
  WHERE offer.circle_id < held.circle_id
  GROUP BY step.user_id, step.other_id
)
SELECT *, count(*) OVER (PARTITION BY user_id, circle_id) AS circle_size,
       count(DISTINCT circle_id) OVER (PARTITION BY user_id) AS circle_count
FROM circles
"""
