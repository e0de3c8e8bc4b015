"""Tables stored as folders, archives of odd texts, strict JSON and interrupted merges."""

import pytest
from pyspark.sql import functions as F
from plexus.sinks.article_table import ArticleTable
from plexus.sources.feed import feed_articles
from plexus.sources.tables import read_table
from plexus.sources.text_layouts import read_input


@pytest.fixture(scope="module")
def folder_tables(spark, sf_small, tmp_path_factory):
    """The messages table as a folder of three part files."""
    root = tmp_path_factory.mktemp("tables")
    read_table(spark, sf_small, "messages").repartition(3).write.parquet(str(root / "messages.parquet"))
    return str(root)


def test_parquet_folder_of_any_name(spark, sf_small, scratch_dir):
    lines = read_table(spark, sf_small, "friend_lists")
    lines.write.parquet(f"{scratch_dir}/lines")
    assert read_input(spark, f"{scratch_dir}/lines", "friend_lists").count() == lines.count()


def _messages(spark, topic, values):
    return spark.createDataFrame([(topic, 0, i, None, None, v.encode()) for i, v in enumerate(values)],
                                 "topic string, partition_id int, msg_offset long, sent_at timestamp, msg_key binary, msg_value binary"
                                 ).withColumn("sent_at", F.lit("2020-01-01").cast("timestamp"))


def test_article_table_after_an_interrupted_merge(spark, sf_mid, scratch_dir):
    articles = feed_articles(read_table(spark, sf_mid, "feed_responses"))
    table = ArticleTable(spark, f"{scratch_dir}/t", buckets=4)
    table.merge(articles)
    spark.range(3).write.parquet(f"{scratch_dir}/t/v=2")  # what a merge leaves that dies before its manifest
    before = table.read().count()
    again = ArticleTable(spark, f"{scratch_dir}/t", buckets=9)
    assert again.buckets == 4
    assert again.merge(articles.limit(20)) == 2
    assert again.read().count() == again.read().select("article_id").distinct().count() == before
