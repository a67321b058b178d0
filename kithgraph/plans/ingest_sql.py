"""DuckDB reference queries for the jobs in ``ingest``."""

from kithgraph.plans.shared_sql import (
    AS_OF,
    EXPORTED_LINKS,
    EXPORTED_PEOPLE,
    VALIDATED_ADJACENCY,
    VALIDATED_PROFILES,
    STORED_LINKS,
)

_VALIDATED_LINES = f"""{VALIDATED_ADJACENCY}, {VALIDATED_PROFILES}, judged AS (
  SELECT 'adjacency_lines' AS source, line_id, file_name, reason, line, user_id
  FROM judged_adjacency
  UNION ALL
  SELECT 'profile_lines', line_id, file_name, reason, line, user_id FROM judged_profiles
)"""

LOAD_ADJACENCY = f"""
WITH {EXPORTED_LINKS}
SELECT user_id, count(friend_id) AS friend_count,
       coalesce(string_agg(friend_id, ',' ORDER BY friend_id), '') AS friends
FROM (SELECT DISTINCT user_id FROM judged_adjacency WHERE reason IS NULL)
LEFT JOIN links USING (user_id)
GROUP BY user_id
"""

LOAD_PROFILES = f"WITH {EXPORTED_PEOPLE} SELECT * FROM people"

QUARANTINE_BAD_LINES = f"""
WITH {_VALIDATED_LINES}
SELECT source, line_id, file_name, reason, line FROM judged WHERE reason IS NOT NULL
"""

VALIDATE_EXPORT_FILES = f"""
WITH {_VALIDATED_LINES}
SELECT source, file_name, count(*) AS line_count, count(reason) AS invalid_count,
       count(DISTINCT user_id) FILTER (reason IS NULL) AS user_count,
       min(line_id) FILTER (reason IS NOT NULL) AS first_invalid_line_id,
       count(reason) = 0 AS passes_strict
FROM judged GROUP BY source, file_name
"""

BIRTH_DATE_AUDIT = f"""
WITH {VALIDATED_PROFILES}
SELECT line_id, user_id, fields[10] AS dob_text, dob,
       CASE WHEN dob IS NULL THEN 'unreadable'
            WHEN month(dob) <> written_month OR day(dob) <> written_day THEN 'rolled'
            WHEN dob > {AS_OF} THEN 'future' END AS finding
FROM judged_profiles WHERE reason IS NULL AND finding IS NOT NULL
"""

PROFILE_COVERAGE_AUDIT = f"""
WITH {STORED_LINKS}, ids AS (
  SELECT user_id FROM profiles UNION SELECT user_id FROM links UNION SELECT friend_id FROM links
), counted AS (
  SELECT user_id,
         (SELECT count(*) FROM links WHERE links.user_id = ids.user_id) AS lists_count,
         (SELECT count(*) FROM links WHERE links.friend_id = ids.user_id) AS listed_by_count
  FROM ids
)
SELECT c.user_id,
       CASE WHEN p.user_id IS NULL AND lists_count = 0 THEN 'unknown_user'
            WHEN p.user_id IS NULL THEN 'no_profile'
            WHEN listed_by_count = 0 THEN 'never_listed'
            WHEN dob IS NULL THEN 'no_birth_date' END AS finding,
       lists_count, listed_by_count
FROM counted c LEFT JOIN profiles p ON p.user_id = c.user_id
WHERE finding IS NOT NULL
"""

EXPORT_ADJACENCY_TEXT = """
SELECT user_id, count(friend_id) AS friend_count,
       concat(user_id, chr(9), string_agg(friend_id, ',' ORDER BY friend_id)) AS line
FROM (SELECT DISTINCT user_id, friend_id FROM friend_edges)
GROUP BY user_id
"""

LISTS_TO_EDGE_TABLE = """
SELECT user_id, friend_id, count(*) AS times_listed
FROM (SELECT user_id, unnest(friends) AS friend_id FROM friend_lists)
WHERE user_id <> friend_id
GROUP BY ALL
"""

SYMMETRIZE_FRIEND_PAIRS = """
SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
       CASE WHEN count(DISTINCT user_id) = 2 THEN 'both'
            WHEN min(user_id) < min(friend_id) THEN 'a_to_b'
            ELSE 'b_to_a' END AS direction,
       timezone('UTC', min(listed_at)) AS first_listed_at
FROM friend_edges WHERE user_id <> friend_id
GROUP BY user_a, user_b
"""
