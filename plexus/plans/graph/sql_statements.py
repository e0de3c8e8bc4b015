"""Plain SQL statements of what the friend-graph queries return.

They restate each result set over the raw ``friend_lists`` and ``profiles``
tables in DuckDB's dialect, straightforwardly (whole-list intersections, no
degree ordering), so tests can check the Spark plans against an independent
formulation.
"""

CLEAN_LISTS_CTE = r"""
tokens AS (
    SELECT user_id,
           regexp_replace(unnest(string_split(coalesce(friends, ''), ',')),
                          '^\s+|\s+$', '', 'g') AS tok
    FROM friend_lists
),
ids AS (
    SELECT user_id,
           CASE WHEN regexp_full_match(tok, '[+-]?[0-9]+') THEN TRY_CAST(tok AS BIGINT) END AS fid
    FROM tokens
),
lists AS (
    SELECT user_id,
           coalesce(list_sort(list_distinct(list(fid) FILTER (WHERE fid IS NOT NULL AND fid <> user_id))),
                    []::BIGINT[]) AS friends
    FROM ids GROUP BY user_id
),
entries AS (
    SELECT user_id, unnest(friends) AS friend_id FROM lists
),
pairs AS (
    SELECT DISTINCT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b
    FROM entries
),
mutual AS (
    SELECT p.user_a, p.user_b,
           list_sort(list_intersect(coalesce(la.friends, []::BIGINT[]),
                                    coalesce(lb.friends, []::BIGINT[]))) AS mutual
    FROM pairs p
    LEFT JOIN lists la ON la.user_id = p.user_a
    LEFT JOIN lists lb ON lb.user_id = p.user_b
)
"""

VALID_PROFILES_CTE = r"""
valid AS (
    SELECT *,
           CASE WHEN regexp_full_match(birthday, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN TRY_CAST(printf('%04d-%02d-%02d',
                                     CAST(split_part(birthday, '/', 3) AS INTEGER),
                                     CAST(split_part(birthday, '/', 1) AS INTEGER),
                                     CAST(split_part(birthday, '/', 2) AS INTEGER)) AS DATE)
           END AS birth_date
    FROM profiles
    WHERE user_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
      AND address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
      AND zip_code IS NOT NULL AND country IS NOT NULL AND user_name IS NOT NULL
      AND birthday IS NOT NULL
),
one_profile AS (
    SELECT user_id, min((first_name, last_name, address, city, state, zip_code, country,
                         user_name, birth_date)) AS p
    FROM valid GROUP BY user_id
),
ages AS (
    SELECT user_id,
           CAST(year(DATE '2023-01-01') - year(b)
                - CASE WHEN month(b) > 1 OR (month(b) = 1 AND day(b) > 1) THEN 1 ELSE 0 END
                AS INTEGER) AS age
    FROM (SELECT user_id, min(birth_date) AS b FROM valid
          WHERE birth_date IS NOT NULL GROUP BY user_id)
)
"""

CLEAN_FRIEND_LISTS_SQL = f"WITH {CLEAN_LISTS_CTE} SELECT user_id, friends FROM lists"

FRIEND_PAIRS_SQL = f"WITH {CLEAN_LISTS_CTE} SELECT user_a, user_b FROM pairs"

MUTUAL_FRIENDS_SQL = f"WITH {CLEAN_LISTS_CTE} SELECT user_a, user_b, mutual FROM mutual"

MUTUAL_FRIEND_COUNTS_SQL = f"""WITH {CLEAN_LISTS_CTE}
SELECT user_a, user_b, CAST(len(mutual) AS INTEGER) AS n_mutual
FROM mutual ORDER BY user_a, user_b"""

TOP_MUTUAL_PAIRS_SQL = f"""WITH {CLEAN_LISTS_CTE}
SELECT user_a, user_b, CAST(len(mutual) AS INTEGER) AS n_mutual, mutual
FROM mutual ORDER BY n_mutual DESC, user_a, user_b LIMIT 10"""

MUTUAL_COUNT_HISTOGRAM_SQL = f"""WITH {CLEAN_LISTS_CTE}
SELECT CAST(len(mutual) AS INTEGER) AS n_mutual, count(*) AS n_pairs
FROM mutual GROUP BY 1"""

ASYMMETRIC_FRIEND_PAIRS_SQL = f"""WITH {CLEAN_LISTS_CTE}
SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
       min(user_id) AS listed_by
FROM entries GROUP BY 1, 2 HAVING count(*) = 1"""

FRIEND_COUNTS_SQL = f"""WITH {CLEAN_LISTS_CTE},
ends AS (SELECT user_a AS user_id FROM pairs UNION ALL SELECT user_b FROM pairs),
users AS (SELECT user_id FROM friend_lists UNION SELECT user_id FROM ends)
SELECT u.user_id, (SELECT count(*) FROM ends e WHERE e.user_id = u.user_id) AS n_friends
FROM users u"""

TRIANGLE_COUNT_SQL = f"""WITH {CLEAN_LISTS_CTE}
SELECT count(*) AS n_triangles
FROM pairs p1
JOIN pairs p2 ON p2.user_a = p1.user_b
JOIN pairs p3 ON p3.user_a = p1.user_a AND p3.user_b = p2.user_b"""

MUTUAL_FRIEND_DETAILS_SQL = f"""WITH {CLEAN_LISTS_CTE}, {VALID_PROFILES_CTE},
members AS (
    SELECT user_a, user_b, unnest(mutual) AS friend_id FROM mutual
),
described AS (
    SELECT m.user_a, m.user_b,
           list({{'first_name': o.p[1], 'city': o.p[4]}} ORDER BY m.friend_id) AS details
    FROM members m LEFT JOIN one_profile o ON o.user_id = m.friend_id
    GROUP BY m.user_a, m.user_b
)
SELECT p.user_a, p.user_b,
       coalesce(d.details, []::STRUCT(first_name VARCHAR, city VARCHAR)[]) AS details
FROM pairs p LEFT JOIN described d ON d.user_a = p.user_a AND d.user_b = p.user_b"""

TOP_PAIRS_WITH_PROFILES_SQL = f"""WITH {CLEAN_LISTS_CTE}, {VALID_PROFILES_CTE},
top AS (
    SELECT user_a, user_b, CAST(len(mutual) AS INTEGER) AS n_mutual
    FROM mutual ORDER BY n_mutual DESC, user_a, user_b LIMIT 10
)
SELECT t.user_a, t.user_b, t.n_mutual,
       a.p[1] AS a_first_name, a.p[2] AS a_last_name, a.p[3] AS a_address,
       b.p[1] AS b_first_name, b.p[2] AS b_last_name, b.p[3] AS b_address
FROM top t
LEFT JOIN one_profile a ON a.user_id = t.user_a
LEFT JOIN one_profile b ON b.user_id = t.user_b
ORDER BY t.n_mutual DESC, t.user_a, t.user_b"""

CLEAN_PROFILES_SQL = f"""WITH {VALID_PROFILES_CTE}
SELECT user_id, first_name, last_name, address, city, state, zip_code, country, user_name,
       birth_date
FROM valid"""

USER_AGES_SQL = f"WITH {VALID_PROFILES_CTE} SELECT user_id, age FROM ages"

MEAN_FRIEND_AGE_SQL = f"""WITH {CLEAN_LISTS_CTE}, {VALID_PROFILES_CTE}
SELECT e.user_id, avg(a.age) AS mean_friend_age, count(*) AS n_aged_friends
FROM entries e JOIN ages a ON a.user_id = e.friend_id
WHERE e.user_id IN (SELECT user_id FROM valid)
GROUP BY e.user_id"""

LOWEST_MEAN_FRIEND_AGE_SQL = f"""WITH {CLEAN_LISTS_CTE}, {VALID_PROFILES_CTE},
means AS (
    SELECT e.user_id, avg(a.age) AS mean_friend_age
    FROM entries e JOIN ages a ON a.user_id = e.friend_id
    WHERE e.user_id IN (SELECT user_id FROM valid)
    GROUP BY e.user_id
),
lowest AS (SELECT * FROM means ORDER BY mean_friend_age, user_id LIMIT 15)
SELECT l.user_id, o.p[1] AS first_name, a.age,
       o.p[3] AS address, o.p[4] AS city, o.p[5] AS state, l.mean_friend_age
FROM lowest l JOIN one_profile o ON o.user_id = l.user_id
LEFT JOIN ages a ON a.user_id = l.user_id
ORDER BY l.mean_friend_age DESC, l.user_id"""

FRIENDS_WITHOUT_PROFILE_SQL = f"""WITH {CLEAN_LISTS_CTE}, {VALID_PROFILES_CTE}
SELECT friend_id AS user_id, count(DISTINCT user_id) AS n_listing_users
FROM entries WHERE friend_id NOT IN (SELECT user_id FROM valid)
GROUP BY friend_id"""

FRIEND_RECOMMENDATIONS_SQL = f"""
WITH {CLEAN_LISTS_CTE},
shared AS (
    SELECT a.user_id, b.user_id AS candidate_id, CAST(count(*) AS INTEGER) AS n_mutual
    FROM entries a JOIN entries b ON a.friend_id = b.friend_id AND a.user_id <> b.user_id
    GROUP BY ALL
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY n_mutual DESC, candidate_id) AS INTEGER) AS rec_rank,
       candidate_id, n_mutual
FROM shared s
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.user_a = least(s.user_id, s.candidate_id)
                                          AND p.user_b = greatest(s.user_id, s.candidate_id))
QUALIFY rec_rank <= 10"""
