"""DuckDB reference queries for the jobs in ``reports``."""

from kithgraph.plans.shared_sql import (
    AVERAGE_AGES,
    EXPORTED_LINKS,
    EXPORTED_PEOPLE,
    BOTTOM_FIFTEEN_BY_AGE,
    LISTED_LINKS,
    MUTUAL,
    MUTUAL_PROFILES,
    STORED_PEOPLE,
    TOP_TEN_PAIRS,
)

_PAIR_KEY = "user_a || ',' || user_b || chr(9)"
_AGE_LINE = "user_id || chr(9) || address || chr(9) || printf('%.4f', avg_friend_age)"

MUTUAL_FRIENDS_REPORT = f"""
WITH {EXPORTED_LINKS}, {MUTUAL}
SELECT user_a, user_b, mutual_friends, {_PAIR_KEY} || mutual_friends AS line FROM mutual_pairs
"""

TOP_MUTUAL_PAIRS_REPORT = f"""
WITH {EXPORTED_LINKS}, {TOP_TEN_PAIRS}
SELECT *, {_PAIR_KEY} || mutual_count AS line FROM top_ten
"""

MUTUAL_FRIEND_PROFILES_REPORT = f"""
WITH {EXPORTED_LINKS}, {EXPORTED_PEOPLE}, {MUTUAL_PROFILES}
SELECT user_a, user_b, profiles, {_PAIR_KEY} || profiles AS line
FROM mutual_profiles WHERE user_a = 1 AND user_b = 2
"""

FRIEND_AGE_RANKING_REPORT = f"""
WITH {EXPORTED_LINKS}, {EXPORTED_PEOPLE}, {AVERAGE_AGES}
SELECT row_number() OVER (ORDER BY avg_friend_age DESC, user_id) AS position,
       user_id, address, avg_friend_age, {_AGE_LINE} AS line
FROM ranking
"""

LOWEST_FRIEND_AGE_REPORT = f"""
WITH {EXPORTED_LINKS}, {EXPORTED_PEOPLE}, {BOTTOM_FIFTEEN_BY_AGE}
SELECT *, {_AGE_LINE} AS line FROM last_fifteen
"""

_SIZE_AGGREGATES = "count(*) AS line_count, CAST(coalesce(sum(strlen(line)), 0) AS BIGINT) AS byte_count"

ALL_REPORTS_WITH_RESTART = f"""
SELECT 'mutual_friends_report' AS report, {_SIZE_AGGREGATES} FROM ({MUTUAL_FRIENDS_REPORT})
UNION ALL SELECT 'top_mutual_pairs_report', {_SIZE_AGGREGATES} FROM ({TOP_MUTUAL_PAIRS_REPORT})
UNION ALL SELECT 'mutual_friend_profiles_report', {_SIZE_AGGREGATES} FROM ({MUTUAL_FRIEND_PROFILES_REPORT})
UNION ALL SELECT 'friend_age_ranking_report', {_SIZE_AGGREGATES} FROM ({FRIEND_AGE_RANKING_REPORT})
UNION ALL SELECT 'lowest_friend_age_report', {_SIZE_AGGREGATES} FROM ({LOWEST_FRIEND_AGE_REPORT})
"""

RELOAD_PAIR_LIST_REPORT = f"""
WITH {LISTED_LINKS}, {MUTUAL}
SELECT user_a, user_b,
       count(mutual_id) OVER (PARTITION BY user_a, user_b ORDER BY mutual_id) AS position,
       mutual_id AS mutual_friend_id
FROM pairs LEFT JOIN mutual USING (user_a, user_b)
"""

RELOAD_PAIR_COUNT_REPORT = f"""
WITH {LISTED_LINKS}, {MUTUAL}
SELECT user_a, user_b, mutual_count FROM mutual_pairs
"""

RELOAD_USER_AGE_REPORT = f"""
WITH {LISTED_LINKS}, {STORED_PEOPLE}, {AVERAGE_AGES}
SELECT user_id, translate(address, chr(9) || chr(10) || chr(13), '   ') AS address,
       CAST(printf('%.4f', avg_friend_age) AS DOUBLE) AS avg_friend_age
FROM ranking
"""
