"""News jobs: saved feed responses to topic messages to a CSV article archive.

Query functions take ``(spark, data_dir)`` and read ``feed_responses`` or
``messages``. Streaming queries run their stream to completion (available-now
trigger) into a fresh folder below the cluster's checkpoint folder and return
the sink's contents read back as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from plexus.session import run_folder
from plexus.sinks.article_table import ArticleTable
from plexus.sinks.reports import write_table
from plexus.sources.feed import ARTICLE_COLUMNS, split_feed
from plexus.sources.tables import SCHEMAS, read_table, table_path

# Where a replay begins when nothing else is asked for.
REPLAY_START = 10


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_feed(read_table(spark, data_dir, "feed_responses"))[0]


def feed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per article returned in a saved response."""
    return _articles(spark, data_dir).select(*ARTICLE_COLUMNS)


def section_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned articles per section and UTC publication day (occurrences counted).

    The day is computed from epoch seconds, so it is the UTC day whatever the
    session's time zone.
    """
    articles = _articles(spark, data_dir)
    utc_day = F.date_from_unix_date(
        F.floor(F.unix_seconds("published_at") / F.lit(86400)).cast("int"))
    return (articles.where(F.col("section").isNotNull() & F.col("published_at").isNotNull())
            .groupBy("section", utc_day.alias("day"))
            .agg(F.count("*").alias("n_articles")))


def merge_feed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every saved response into a fresh article table; return the table."""
    table = ArticleTable(spark, f"{run_folder(spark, 'merge_feed_articles')}/articles")
    table.merge(_articles(spark, data_dir))
    return table.read().select("article_id", "section", "headline", "body", "published_at",
                               "response_id")


# ---------------------------------------------------------------- batch jobs

def run_feed_articles(spark: SparkSession, responses_path: str, output: str) -> None:
    """Flatten responses to Parquet articles; quarantine unparsable bodies."""
    responses = spark.read.schema(SCHEMAS["feed_responses"]).parquet(responses_path)
    articles, quarantine = split_feed(responses)
    write_table(articles.select(*ARTICLE_COLUMNS), f"{output}/articles")
    write_table(quarantine, f"{output}/quarantine")


def run_merge_feed(spark: SparkSession, responses_path: str, table_path: str) -> int:
    """Upsert saved responses into the article table at ``table_path``; returns its version."""
    responses = spark.read.schema(SCHEMAS["feed_responses"]).parquet(responses_path)
    return ArticleTable(spark, table_path).merge(split_feed(responses)[0])


__all__ = ["feed_articles",
           
           "merge_feed_articles", "run_feed_articles"]
