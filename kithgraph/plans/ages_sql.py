"""DuckDB reference queries for the exact (non-approximate) jobs in ``ages``."""

from kithgraph.plans.shared_sql import (
    AS_OF,
    AVERAGE_AGES,
    FRIENDS,
    BOTTOM_FIFTEEN_BY_AGE,
    LISTED_LINKS,
    STORED_LINKS,
    STORED_PEOPLE,
)

_STORED_AVERAGES = f"{STORED_LINKS}, {STORED_PEOPLE}, {AVERAGE_AGES}"

AVERAGE_FRIEND_AGE = f"""
WITH {_STORED_AVERAGES}
SELECT user_id, friend_count, friend_count - known_count AS unknown_count, avg_friend_age,
       whole_years / nullif(known_count, 0) AS avg_known_age
FROM averages
"""

FRIEND_AGE_RANKING = f"""
WITH {_STORED_AVERAGES}
SELECT user_id, address, avg_friend_age FROM ranking ORDER BY avg_friend_age DESC, user_id
"""

LOWEST_FRIEND_AGE = f"""
WITH {STORED_LINKS}, {STORED_PEOPLE}, {BOTTOM_FIFTEEN_BY_AGE} SELECT * FROM last_fifteen
"""

_POSITIONS = f"""{STORED_PEOPLE}, {AVERAGE_AGES}
SELECT *, row_number() OVER (ORDER BY avg_friend_age DESC, user_id) AS place FROM ranking"""

FRIEND_AGE_RANK_CHANGES = f"""
SELECT user_id, earlier.place AS earlier_position, earlier.avg_friend_age AS earlier_avg,
       later.place AS later_position, later.avg_friend_age AS later_avg
FROM (WITH {LISTED_LINKS}, {_POSITIONS}) earlier
FULL JOIN (WITH {STORED_LINKS}, {_POSITIONS}) later USING (user_id)
"""

LOWEST_FRIEND_AGE_PER_STATE = f"""
WITH {_STORED_AVERAGES}, placed AS (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY avg_friend_age DESC, user_id)
              - greatest(count(*) OVER (PARTITION BY state) - 15, 0) AS place
  FROM ranking WHERE state <> ''
)
SELECT state, CAST(place AS INT) AS position, user_id, address, avg_friend_age
FROM placed WHERE place >= 1
"""

_AGE_SUMMARY = """count(*) AS user_count, avg(avg_friend_age) AS mean_age,
  min(avg_friend_age) AS min_age, max(avg_friend_age) AS max_age"""

FRIEND_AGE_BY_PLACE = f"""
WITH {_STORED_AVERAGES}, places AS (
  SELECT coalesce(state, '') AS state, coalesce(city, '') AS city, avg_friend_age FROM ranking
)
SELECT 'city' AS level, state, city, {_AGE_SUMMARY} FROM places GROUP BY state, city
UNION ALL SELECT 'state', state, '', {_AGE_SUMMARY} FROM places GROUP BY state
UNION ALL SELECT 'all', '', '', {_AGE_SUMMARY} FROM places HAVING count(*) > 0
"""

FRIEND_AGE_SPREAD = f"""
WITH {STORED_LINKS}, {FRIENDS}, aged AS (
  SELECT ties.user_id, friend_id, dob, ({AS_OF} - dob) / 365 AS age
  FROM ties JOIN profiles ON profiles.user_id = friend_id
  WHERE dob IS NOT NULL
)
SELECT user_id, count(*) AS known_count, min(age) AS min_age,
       median({AS_OF} - dob) / 365 AS median_age, max(age) AS max_age,
       first(friend_id ORDER BY dob, friend_id) AS oldest_friend_id
FROM aged GROUP BY user_id
"""

AGE_MIXING_MATRIX = f"""
WITH {STORED_LINKS}, {FRIENDS}, bands AS (
  SELECT user_id, CAST(({AS_OF} - dob) // 3650 * 10 AS INT) AS band
  FROM profiles WHERE dob <= {AS_OF}
), matrix AS (
  SELECT coalesce(own.band, -1) AS user_band, coalesce(other.band, -1) AS friend_band,
         count(*) AS tie_count
  FROM ties
  LEFT JOIN bands own ON own.user_id = ties.user_id
  LEFT JOIN bands other ON other.user_id = friend_id
  GROUP BY ALL
)
SELECT *, tie_count / sum(tie_count) OVER (PARTITION BY user_band) AS share FROM matrix
"""
