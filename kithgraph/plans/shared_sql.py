"""DuckDB common table expressions (CTEs) shared by the ``*_sql`` modules.

The queries favor simplicity over scalability, so that they stay independent of the Spark
implementations they validate. Each stored table must be registered as a view.
"""

AS_OF = "DATE '2020-01-01'"

STORED_LINKS = """links AS (
  SELECT DISTINCT user_id, friend_id FROM friend_edges WHERE friend_id IS NOT NULL
)"""

LISTED_LINKS = """links AS (
  SELECT DISTINCT user_id, friend_id
  FROM (SELECT user_id, unnest(friends) AS friend_id FROM friend_lists)
  WHERE friend_id IS NOT NULL
)"""

LINK_CHANGE_EVENTS = """counted_events AS (
  SELECT DISTINCT * FROM friend_events WHERE kind IN ('add', 'remove') AND friend_id IS NOT NULL
)"""

FINAL_LINKS = f"""{LINK_CHANGE_EVENTS}, deciding_events AS (
  SELECT * FROM counted_events
  QUALIFY row_number() OVER (
    PARTITION BY user_id, friend_id ORDER BY event_at DESC, event_id DESC) = 1
), timed_links AS (
  SELECT user_id, friend_id, event_at AS listed_at FROM deciding_events WHERE kind = 'add'
  UNION ALL
  SELECT user_id, friend_id, min(listed_at)
  FROM friend_edges ANTI JOIN deciding_events USING (user_id, friend_id)
  WHERE friend_id IS NOT NULL
  GROUP BY ALL
), links AS (SELECT user_id, friend_id FROM timed_links)"""

STORED_PEOPLE = "people AS (SELECT * FROM profiles)"

LATEST_PROFILE_UPDATES = """deciding_updates AS (
  SELECT * FROM profile_updates
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1
)"""

FINAL_PEOPLE = f"""{LATEST_PROFILE_UPDATES}, people AS (
  SELECT user_id, name, street, city, state, dob, update_id AS last_update_id
  FROM deciding_updates WHERE NOT is_deleted
  UNION ALL
  SELECT user_id, name, street, city, state, dob, NULL
  FROM profiles ANTI JOIN deciding_updates USING (user_id)
)"""


def _cast_to_id(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


VALIDATED_ADJACENCY = f"""adjacency_fields AS (
  SELECT *, rtrim(line, chr(9) || ',') AS stripped, string_split(stripped, chr(9)) AS fields
  FROM adjacency_lines
), adjacency_ids AS (
  SELECT *, {_cast_to_id("fields[1]")} AS user_id,
         coalesce([{_cast_to_id("part")} FOR part IN string_split(fields[2], ',')], []) AS friends
  FROM adjacency_fields
), judged_adjacency AS (
  SELECT *, CASE WHEN stripped = '' THEN 'blank'
                 WHEN len(fields) > 2 THEN 'field_count'
                 WHEN user_id IS NULL THEN 'bad_user_id'
                 WHEN list_count(friends) < len(friends) THEN 'bad_friend_id' END AS reason
  FROM adjacency_ids
)"""

EXPORTED_LINKS = f"""{VALIDATED_ADJACENCY}, links AS (
  SELECT DISTINCT user_id, friend_id
  FROM (SELECT user_id, unnest(friends) AS friend_id FROM judged_adjacency WHERE reason IS NULL)
)"""

VALIDATED_PROFILES = f"""profile_fields AS (
  SELECT *, rtrim(line, ',') AS stripped, string_split(stripped, ',') AS fields,
         regexp_extract(
           fields[10], '^ *([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{1,4}})', ['m', 'd', 'y']
         ) AS written
  FROM profile_lines
), profile_values AS (
  SELECT *, {_cast_to_id("trim(fields[1], ' ')")} AS user_id,
         TRY_CAST(written.m AS INT) AS written_month,
         TRY_CAST(written.d AS INT) AS written_day,
         CAST(make_date(TRY_CAST(written.y AS INT), 1, 1) + to_months(written_month - 1) AS DATE)
           + (written_day - 1) AS rolled
  FROM profile_fields
), judged_profiles AS (
  SELECT *, CASE WHEN year(rolled) BETWEEN 1 AND 9999 THEN rolled END AS dob,
         CASE WHEN stripped = '' THEN 'blank'
              WHEN len(fields) <> 10 THEN 'field_count'
              WHEN user_id IS NULL THEN 'bad_user_id' END AS reason
  FROM profile_values
)"""

EXPORTED_PEOPLE = f"""{VALIDATED_PROFILES}, people AS (
  SELECT user_id, fields[2] AS name, fields[4] AS street, fields[5] AS city, fields[6] AS state, dob
  FROM judged_profiles WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_id DESC) = 1
)"""

# The CTEs below must be preceded by one of the `links` CTEs above and, where used, a `people` CTE.

FRIENDS = """ties AS (
  SELECT l.user_id, l.friend_id
  FROM links l JOIN links back ON back.user_id = l.friend_id AND back.friend_id = l.user_id
  WHERE l.user_id <> l.friend_id
), pairs AS (
  SELECT user_id AS user_a, friend_id AS user_b FROM ties WHERE user_id < friend_id
), degrees AS (
  SELECT user_id, count(*) AS friend_count FROM ties GROUP BY ALL
)"""

MUTUAL = f"""{FRIENDS}, mutual AS (
  SELECT user_a, user_b, a.friend_id AS mutual_id
  FROM pairs
  JOIN links a ON a.user_id = user_a
  JOIN links b ON b.user_id = user_b AND b.friend_id = a.friend_id
), mutual_pairs AS (
  SELECT user_a, user_b, count(mutual_id) AS mutual_count,
         coalesce(string_agg(mutual_id, ', ' ORDER BY mutual_id), '') AS mutual_friends
  FROM pairs LEFT JOIN mutual USING (user_a, user_b)
  GROUP BY ALL
)"""

TOP_TEN_PAIRS = f"""{MUTUAL}, top_ten AS (
  SELECT row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b) AS position,
         user_a, user_b, mutual_count
  FROM mutual_pairs QUALIFY position <= 10
)"""

NAME_CITY = "concat(name, ':', city)"
ADDRESS = "concat(street, ',', city, ',', state)"

MUTUAL_PROFILES = f"""{MUTUAL}, mutual_profiles AS (
  SELECT user_a, user_b, count(*) AS mutual_count, count(user_id) AS matched_count,
         concat('[', string_agg({NAME_CITY}, ',' ORDER BY mutual_id)
                       FILTER (user_id IS NOT NULL), ']') AS profiles
  FROM mutual LEFT JOIN people ON user_id = mutual_id
  GROUP BY ALL
)"""

TRIANGLES = f"""{FRIENDS}, triangles AS (
  SELECT ab.user_a, ab.user_b, bc.user_b AS user_c
  FROM pairs ab
  JOIN pairs bc ON bc.user_a = ab.user_b
  SEMI JOIN pairs ac ON ac.user_a = ab.user_a AND ac.user_b = bc.user_b
)"""

AVERAGE_AGES = f"""averages AS (
  SELECT friend_id AS user_id, count(*) AS friend_count, count(dob) AS known_count,
         CAST(sum(coalesce({AS_OF} - dob, 0)) // 365 AS DOUBLE) AS whole_years,
         whole_years / count(*) AS avg_friend_age
  FROM links LEFT JOIN people USING (user_id)
  GROUP BY friend_id
), ranking AS (
  SELECT user_id, {ADDRESS} AS address, avg_friend_age, city, state
  FROM averages JOIN people USING (user_id)
)"""

BOTTOM_FIFTEEN_BY_AGE = f"""{AVERAGE_AGES}, last_fifteen AS (
  SELECT row_number() OVER (ORDER BY avg_friend_age DESC, user_id) AS position,
         user_id, address, avg_friend_age
  FROM (SELECT * FROM ranking ORDER BY avg_friend_age, user_id DESC LIMIT 15)
)"""
