"""Business and review operators.

Reviews are far more numerous than businesses and heavily skewed (one
business can hold a large share of all reviews). Wherever a result needs only
per-business figures, reviews are first reduced per ``business_id`` (sum and
count of stars), which Spark does map-side before the shuffle; the hot
business then costs one row, and only the reduced table meets the businesses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.functions.business import address_state, category_list
from plexus.operators.topk import top_k, top_k_per_group

GROUP_COLUMNS = ["business_id", "full_address", "categories"]


def clean_businesses(raw: DataFrame) -> DataFrame:
    """``(business_id, full_address, categories array, state)``, one row per input row."""
    return raw.select("business_id", "full_address",
                      category_list(F.col("categories")).alias("categories"),
                      address_state(F.col("full_address")).alias("state"))


def distinct_businesses(raw: DataFrame) -> DataFrame:
    """Cleaned business rows with identical raw rows counted once."""
    return clean_businesses(raw.distinct())


def star_totals(reviews: DataFrame) -> DataFrame:
    """Per business: review rows, non-null star count and star sum."""
    return (reviews.groupBy("business_id")
            .agg(F.count("*").alias("n_reviews"),
                 F.count("stars").alias("n_stars"),
                 F.sum("stars").alias("sum_stars")))


def reviews_with_business(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Every review with its business's address, categories and state.

    A left join keeps reviews of unknown businesses; repeated business rows
    repeat the review. Reviews stay on the left so a hot business can be split
    by adaptive skew handling.
    """
    return (reviews.join(businesses, "business_id", "left")
            .select("review_id", "user_id", "business_id", "stars",
                    "full_address", "categories", "state"))


def ratings_in_category(reviews: DataFrame, businesses: DataFrame, category: str) -> DataFrame:
    """Reviewer and stars of every review paired with a business row in ``category``.

    Businesses are filtered before the join, so only matching rows meet reviews.
    """
    in_category = (businesses.where(F.array_contains("categories", category))
                   .select("business_id"))
    return reviews.join(in_category, "business_id").select("user_id", "stars")


def rated_groups(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Mean stars per (business_id, full_address, categories) group with any stars.

    Each review pairs with every business row of its id; identical business
    rows therefore count every pairing, which leaves the mean unchanged.
    """
    totals = star_totals(reviews)
    joined = businesses.join(totals, "business_id")
    return (joined.groupBy(*GROUP_COLUMNS, "state")
            .agg(F.sum("n_stars").alias("n_stars"), F.sum("sum_stars").alias("sum_stars"))
            .where(F.col("n_stars") > 0)
            .select(*GROUP_COLUMNS, "state",
                    (F.col("sum_stars") / F.col("n_stars")).alias("mean_rating")))


def _rank_order():
    return [F.desc("mean_rating"), F.asc("business_id"), F.asc("full_address"),
            F.asc(F.array_join("categories", ", "))]


def top_rated_in_state(reviews: DataFrame, businesses: DataFrame, state: str,
                       k: int = 10) -> DataFrame:
    """The ``k`` best groups of ``state`` by mean stars; businesses filtered first."""
    in_state = businesses.where(F.col("state") == state)
    groups = rated_groups(reviews, in_state)
    return (top_k(groups, _rank_order(), k)
            .select("business_id", "full_address", "categories", "mean_rating")
            .orderBy(*_rank_order()))


def top_rated_per_state(reviews: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best groups of every state, ranked 1..k in ``state_rank``."""
    groups = rated_groups(reviews, businesses.where(F.col("state").isNotNull()))
    ranked = top_k_per_group(groups, ["state"], _rank_order(), k, rank_col="state_rank",
                             spread_key=GROUP_COLUMNS)
    return ranked.select("state", F.col("state_rank").cast("int").alias("state_rank"),
                         "business_id", "full_address", "mean_rating")


def business_mean_ratings(reviews: DataFrame, raw_businesses: DataFrame) -> DataFrame:
    """Review count and mean stars of every (deduplicated) business row with reviews."""
    businesses = distinct_businesses(raw_businesses)
    return (businesses.join(star_totals(reviews), "business_id")
            .select("business_id", "full_address", "state", "n_reviews",
                    F.when(F.col("n_stars") > 0,
                           F.col("sum_stars") / F.col("n_stars")).alias("mean_rating")))


def category_mean_ratings(reviews: DataFrame, raw_businesses: DataFrame) -> DataFrame:
    """Review count and mean stars per category over deduplicated business rows."""
    categories = (distinct_businesses(raw_businesses)
                  .select("business_id",
                          F.explode(F.array_distinct("categories")).alias("category")))
    return (categories.join(star_totals(reviews), "business_id")
            .groupBy("category")
            .agg(F.sum("n_reviews").alias("n_reviews"),
                 F.sum("n_stars").alias("n_stars"),
                 F.sum("sum_stars").alias("sum_stars"))
            .select("category", "n_reviews",
                    F.when(F.col("n_stars") > 0,
                           F.col("sum_stars") / F.col("n_stars")).alias("mean_rating")))


def reviews_unknown_business(reviews: DataFrame, raw_businesses: DataFrame) -> DataFrame:
    """Review rows whose business_id names no business row."""
    known = raw_businesses.select("business_id")
    return reviews.join(known, "business_id", "left_anti").select(
        "review_id", "user_id", "business_id", "stars")


def duplicate_businesses(raw_businesses: DataFrame) -> DataFrame:
    """Business ids on two or more rows, with row and distinct-row counts."""
    whole_row = F.struct("business_id", "full_address", "categories")
    return (raw_businesses.groupBy("business_id")
            .agg(F.count("*").alias("n_rows"),
                 F.count_distinct(whole_row).alias("n_distinct_rows"))
            .where(F.col("n_rows") >= 2))


def top_reviewers(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` reviewers with most review rows, with the mean of their stars.

    Reviews are reduced per reviewer map-side, so a prolific reviewer costs
    one row per partition; ties go to the smaller ``user_id``.
    """
    per_user = (reviews.groupBy("user_id")
                .agg(F.count("*").alias("n_reviews"), F.avg("stars").alias("mean_stars")))
    return top_k(per_user, [F.desc("n_reviews"), F.asc("user_id")], k).orderBy(
        F.desc("n_reviews"), "user_id")
