"""Plain SQL statements of what the review queries return (DuckDB dialect)."""

BUSINESS_CTE = r"""
biz AS (
    SELECT business_id, full_address,
           CASE WHEN categories IS NOT NULL THEN
               list_filter(string_split(substr(categories, 6, greatest(length(categories) - 6, 0)), ', '),
                           lambda x: x <> '')
           END AS categories,
           CASE WHEN len(string_split(full_address, ' ')) >= 2
                THEN string_split(full_address, ' ')[-2] END AS state
    FROM businesses
),
dbiz AS (
    SELECT business_id, full_address,
           CASE WHEN categories IS NOT NULL THEN
               list_filter(string_split(substr(categories, 6, greatest(length(categories) - 6, 0)), ', '),
                           lambda x: x <> '')
           END AS categories,
           CASE WHEN len(string_split(full_address, ' ')) >= 2
                THEN string_split(full_address, ' ')[-2] END AS state
    FROM (SELECT DISTINCT business_id, full_address, categories FROM businesses)
),
groups AS (
    SELECT b.business_id, b.full_address, b.categories, b.state, avg(r.stars) AS mean_rating
    FROM reviews r JOIN biz b ON b.business_id = r.business_id
    GROUP BY b.business_id, b.full_address, b.categories, b.state
    HAVING count(r.stars) > 0
)
"""

CLEAN_BUSINESSES_SQL = f"WITH {BUSINESS_CTE} SELECT business_id, full_address, categories, state FROM biz"

RATINGS_IN_CATEGORY_SQL = f"""WITH {BUSINESS_CTE}
SELECT r.user_id, r.stars
FROM reviews r JOIN biz b ON b.business_id = r.business_id
WHERE list_contains(b.categories, 'Colleges & Universities')"""

TOP_RATED_IN_STATE_SQL = f"""WITH {BUSINESS_CTE}
SELECT business_id, full_address, categories, mean_rating
FROM groups WHERE state = 'NY'
ORDER BY mean_rating DESC, business_id, full_address, array_to_string(categories, ', ')
LIMIT 10"""

TOP_RATED_PER_STATE_SQL = f"""WITH {BUSINESS_CTE},
ranked AS (
    SELECT state, business_id, full_address, mean_rating,
           row_number() OVER (PARTITION BY state ORDER BY mean_rating DESC, business_id,
                              full_address, array_to_string(categories, ', ')) AS state_rank
    FROM groups WHERE state IS NOT NULL
)
SELECT state, CAST(state_rank AS INTEGER) AS state_rank, business_id, full_address, mean_rating
FROM ranked WHERE state_rank <= 10"""

BUSINESS_MEAN_RATINGS_SQL = f"""WITH {BUSINESS_CTE}
SELECT b.business_id, b.full_address, b.state, count(*) AS n_reviews, avg(r.stars) AS mean_rating
FROM reviews r JOIN dbiz b ON b.business_id = r.business_id
GROUP BY b.business_id, b.full_address, b.categories, b.state"""

CATEGORY_MEAN_RATINGS_SQL = f"""WITH {BUSINESS_CTE},
cats AS (SELECT business_id, unnest(list_distinct(categories)) AS category FROM dbiz)
SELECT c.category, count(*) AS n_reviews, avg(r.stars) AS mean_rating
FROM reviews r JOIN cats c ON c.business_id = r.business_id
GROUP BY c.category"""

REVIEWS_UNKNOWN_BUSINESS_SQL = """
SELECT review_id, user_id, business_id, stars FROM reviews r
WHERE NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = r.business_id)"""

DUPLICATE_BUSINESSES_SQL = """
SELECT business_id, count(*) AS n_rows,
       count(DISTINCT (business_id, full_address, categories)) AS n_distinct_rows
FROM businesses GROUP BY business_id HAVING count(*) >= 2"""

REVIEWS_WITH_BUSINESS_SQL = f"""WITH {BUSINESS_CTE}
SELECT r.review_id, r.user_id, r.business_id, r.stars, b.full_address, b.categories, b.state
FROM reviews r LEFT JOIN biz b ON b.business_id = r.business_id"""

TOP_REVIEWERS_SQL = """
SELECT user_id, count(*) AS n_reviews, avg(stars) AS mean_stars
FROM reviews GROUP BY user_id ORDER BY n_reviews DESC, user_id LIMIT 10"""
