"""Business-review jobs: ratings in a category, best-rated businesses, validation.

Query functions take ``(spark, data_dir)`` and read the raw ``reviews`` and
``businesses`` tables. The ``run_*`` jobs take input and output paths (Parquet,
or the ``::``-separated text layouts) and write text reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.operators import reviews as R
from plexus.sinks.reports import tab_line, write_report
from plexus.sources.tables import read_table
from plexus.sources.text_layouts import read_input

CATEGORY = "Colleges & Universities"
STATE = "NY"
TOP_K = 10


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "businesses")


def ratings_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer and stars of every review of a business in the category."""
    reviews, businesses = _inputs(spark, data_dir)
    return R.ratings_in_category(reviews, R.clean_businesses(businesses), CATEGORY)


def top_rated_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated businesses in New York State by mean stars."""
    reviews, businesses = _inputs(spark, data_dir)
    return R.top_rated_in_state(reviews, R.clean_businesses(businesses), STATE, TOP_K)


def clean_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business rows with parsed category list and state."""
    return R.clean_businesses(read_table(spark, data_dir, "businesses"))


def business_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean stars of every reviewed business."""
    return R.business_mean_ratings(*_inputs(spark, data_dir))


def category_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean stars per category."""
    return R.category_mean_ratings(*_inputs(spark, data_dir))


def top_rated_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated businesses of every state."""
    reviews, businesses = _inputs(spark, data_dir)
    return R.top_rated_per_state(reviews, R.clean_businesses(businesses), TOP_K)


def reviews_unknown_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews naming no known business."""
    return R.reviews_unknown_business(*_inputs(spark, data_dir))


def duplicate_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business ids that occur on more than one row."""
    return R.duplicate_businesses(read_table(spark, data_dir, "businesses"))


def reviews_with_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with its business's address, categories and state."""
    reviews, businesses = _inputs(spark, data_dir)
    return R.reviews_with_business(reviews, R.clean_businesses(businesses))


def top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten reviewers with most reviews and the mean stars they give."""
    return R.top_reviewers(read_table(spark, data_dir, "reviews"), TOP_K)


# ---------------------------------------------------------------- report layouts

def ratings_in_category_lines(df: DataFrame) -> DataFrame:
    """``user<TAB>stars``."""
    return df.select(tab_line(F.col("user_id"), F.col("stars")).alias("value"))


def top_rated_lines(df: DataFrame) -> DataFrame:
    """``id<TAB>address<TAB>['cat', 'cat']<TAB>mean``."""
    quoted = F.transform("categories", lambda c: F.concat(F.lit("'"), c, F.lit("'")))
    cats = F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
    return df.select(tab_line(F.col("business_id"), F.col("full_address"), cats,
                              F.col("mean_rating")).alias("value"))


# ---------------------------------------------------------------- batch jobs

def run_ratings_in_category(spark: SparkSession, reviews_path: str, businesses_path: str,
                            output: str, category: str = CATEGORY) -> None:
    reviews = read_input(spark, reviews_path, "reviews")
    businesses = R.clean_businesses(read_input(spark, businesses_path, "businesses"))
    write_report(ratings_in_category_lines(R.ratings_in_category(reviews, businesses, category)),
                 output)


def run_top_rated_in_state(spark: SparkSession, reviews_path: str, businesses_path: str,
                           output: str, state: str = STATE, k: int = TOP_K) -> None:
    reviews = read_input(spark, reviews_path, "reviews")
    businesses = R.clean_businesses(read_input(spark, businesses_path, "businesses"))
    result = R.top_rated_in_state(reviews, businesses, state, k)
    write_report(top_rated_lines(result).coalesce(1), output)
