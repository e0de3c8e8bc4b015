"""Plain SQL statements of what the rating queries return (DuckDB dialect)."""

SPLIT_CTE = """
split AS (
    SELECT user_id, item_id, rating, ts,
           CASE WHEN ((ts % 10) + 10) % 10 <= 5 THEN 'train'
                WHEN ((ts % 10) + 10) % 10 <= 7 THEN 'validation'
                ELSE 'test' END AS split
    FROM ratings
)
"""

VALIDATE_RATINGS_SQL = """
SELECT user_id, item_id, rating, ts FROM ratings
WHERE rating IN (1, 2, 3, 4, 5)
  AND user_id BETWEEN 1 AND 2147483647 AND item_id BETWEEN 1 AND 2147483647"""

SPLIT_RATINGS_SQL = f"WITH {SPLIT_CTE} SELECT user_id, item_id, rating, ts, split FROM split"

RATING_SPLIT_COUNTS_SQL = f"WITH {SPLIT_CTE} SELECT split, count(*) AS n FROM split GROUP BY split"

RATING_RMSE_SQL = f"""WITH {SPLIT_CTE},
means AS (SELECT item_id, avg(rating) AS p FROM split
          WHERE split = 'train' AND rating IS NOT NULL GROUP BY item_id),
scored AS (SELECT t.rating, m.p FROM split t LEFT JOIN means m ON m.item_id = t.item_id
           WHERE t.split = 'test' AND t.rating IS NOT NULL)
SELECT count(*) AS n, count(p) AS n_scored,
       sqrt(sum((rating - p) * (rating - p)) / count(p)) AS rmse,
       sqrt(coalesce(sum((rating - p) * (rating - p)), 0) / count(*)) AS rmse_all_rows
FROM scored"""

ITEM_POPULARITY_SQL = f"""WITH {SPLIT_CTE}
SELECT item_id, count(*) AS n_ratings,
       CAST(sum(CASE WHEN split = 'train' THEN 1 ELSE 0 END) AS BIGINT) AS n_train,
       CAST(sum(CASE WHEN split = 'validation' THEN 1 ELSE 0 END) AS BIGINT) AS n_validation,
       CAST(sum(CASE WHEN split = 'test' THEN 1 ELSE 0 END) AS BIGINT) AS n_test,
       avg(CASE WHEN split = 'train' THEN rating END) AS mean_train
FROM split WHERE rating IS NOT NULL GROUP BY item_id"""

SIMILAR_ITEMS_SQL = f"""
WITH newest AS (
    SELECT user_id, item_id, rating FROM ({VALIDATE_RATINGS_SQL})
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) = 1
),
deviations AS (
    SELECT user_id, item_id, rating - avg(rating) OVER (PARTITION BY user_id) AS d FROM newest
),
sizes AS (SELECT item_id, sum(d * d) AS size FROM deviations GROUP BY item_id HAVING sum(d * d) > 0),
pairs AS (
    SELECT a.item_id, b.item_id AS similar_item_id, sum(a.d * b.d) AS product
    FROM deviations a JOIN deviations b ON b.user_id = a.user_id AND b.item_id <> a.item_id GROUP BY ALL
),
scored AS (
    SELECT p.item_id, similar_item_id, round(product / sqrt(s.size * t.size), 6) AS similarity
    FROM pairs p JOIN sizes s ON s.item_id = p.item_id JOIN sizes t ON t.item_id = p.similar_item_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_item_id) AS sim_rank,
       similar_item_id, similarity
FROM scored WHERE similarity > 0 QUALIFY sim_rank <= 10"""
