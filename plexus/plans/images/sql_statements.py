"""Plain SQL statements of what the image queries return (DuckDB dialect)."""

VALID_CTE = """
valid AS (
    SELECT image_id, pixels, label FROM images
    WHERE pixels IS NOT NULL AND len(pixels) = 784 AND list_count(pixels) = 784
      AND list_min(pixels) >= 0 AND list_max(pixels) <= 255
      AND label IS NOT NULL AND label BETWEEN 0 AND 9
)
"""

VALIDATE_IMAGES_SQL = f"WITH {VALID_CTE} SELECT image_id, pixels, label FROM valid"

PREPARE_IMAGES_SQL = f"""WITH {VALID_CTE}
SELECT image_id, list_transform(pixels, lambda p: p / 255.0) AS features, label,
       list_transform(range(10), lambda i: CASE WHEN i = label THEN 1 ELSE 0 END) AS one_hot
FROM valid"""

EVALUATE_LOGITS_SQL = f"""WITH {VALID_CTE},
logits AS (
    SELECT label,
           list_transform(range(10), lambda c: list_sum(pixels[c * 78 + 1 : c * 78 + 78]) / 255.0) AS z
    FROM valid
),
scored AS (
    SELECT label, z,
           list_position(z, list_max(z)) - 1 AS prediction,
           list_max(z) + ln(list_sum(list_transform(z, lambda v: exp(v - list_max(z))))) - z[label + 1] AS loss
    FROM logits
)
SELECT count(*) AS n, CAST(sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) AS BIGINT) AS n_correct,
       sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) / count(*) AS accuracy,
       avg(loss) AS mean_loss
FROM scored"""
