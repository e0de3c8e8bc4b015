"""Explicit schemas for the raw inputs and a reader for a folder of Parquet tables.

Each raw table keeps the shape in which the jobs receive it: friend lists and
business categories are still text, birthdays are still text. Parsing happens in
``plexus.functions`` so the same rules apply to Parquet and to text layouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FRIEND_LINES = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("friends", T.StringType(), True),
])

PROFILE_FIELDS = ["user_id", "first_name", "last_name", "address", "city", "state",
                  "zip_code", "country", "user_name", "birthday"]

PROFILE_LINES = T.StructType(
    [T.StructField("user_id", T.LongType(), False)]
    + [T.StructField(name, T.StringType(), True) for name in PROFILE_FIELDS[1:]])

BUSINESS_LINES = T.StructType([
    T.StructField("business_id", T.StringType(), False),
    T.StructField("full_address", T.StringType(), False),
    T.StructField("categories", T.StringType(), True),
])

REVIEW_LINES = T.StructType([
    T.StructField("review_id", T.StringType(), False),
    T.StructField("user_id", T.StringType(), False),
    T.StructField("business_id", T.StringType(), False),
    T.StructField("stars", T.DoubleType(), True),
])

RATING_LINES = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("item_id", T.LongType(), False),
    T.StructField("rating", T.DoubleType(), True),
    T.StructField("ts", T.LongType(), False),
])

FEED_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("from_date", T.DateType(), False),
    T.StructField("to_date", T.DateType(), False),
    T.StructField("body", T.StringType(), False),
])

MESSAGES = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition_id", T.IntegerType(), False),
    T.StructField("msg_offset", T.LongType(), False),
    T.StructField("sent_at", T.TimestampType(), False),
    T.StructField("msg_key", T.BinaryType(), True),
    T.StructField("msg_value", T.BinaryType(), True),
])

ARTICLES = T.StructType([
    T.StructField("doc_id", T.LongType(), False),
    T.StructField("text", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
])

IMAGES = T.StructType([
    T.StructField("image_id", T.LongType(), False),
    T.StructField("pixels", T.ArrayType(T.IntegerType(), True), True),
    T.StructField("label", T.IntegerType(), True),
])

NETWORKS = T.StructType([
    T.StructField("network_id", T.LongType(), False),
    T.StructField("layers", T.ArrayType(T.StructType([
        T.StructField("kind", T.StringType(), True),
        T.StructField("n_in", T.IntegerType(), True),
        T.StructField("n_out", T.IntegerType(), True),
        T.StructField("window", T.IntegerType(), True),
        T.StructField("weights", T.ArrayType(T.FloatType(), True), True),
        T.StructField("bias", T.ArrayType(T.FloatType(), True), True),
    ]), True), True),
])

SCHEMAS: dict[str, T.StructType] = {
    "friend_lists": FRIEND_LINES,
    "profiles": PROFILE_LINES,
    "businesses": BUSINESS_LINES,
    "reviews": REVIEW_LINES,
    "ratings": RATING_LINES,
    "feed_responses": FEED_RESPONSES,
    "messages": MESSAGES,
    "articles": ARTICLES,
    "images": IMAGES,
    "networks": NETWORKS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _status(spark: SparkSession, pattern: str):
    """Files and folders that match a path, from whichever store it names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []


def is_folder(spark: SparkSession, path: str) -> bool:
    return any(found.isDirectory() for found in _status(spark, path.rstrip("/")))


def holds_parquet(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder with Parquet files."""
    return len(_status(spark, f"{path.rstrip('/')}/*.parquet")) > 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its explicit schema.

    The schema is given rather than inferred, so a missing or retyped column
    fails at read time instead of silently changing results downstream.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
