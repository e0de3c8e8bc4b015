"""Saved news-search responses: parse each JSON document once, flatten its results.

Each response body is parsed a single time into a variant value; the results
array is then read out with an explicit nested schema. Bodies that are not a
JSON object are quarantined with their ``response_id`` instead of failing the
job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.functions.text import strict_json

# The part of a response document the jobs read, as an explicit nested schema.
RESULTS_SCHEMA = ("array<struct<id:string,type:string,sectionId:string,sectionName:string,"
                  "webPublicationDate:string,webTitle:string,"
                  "fields:struct<headline:string,bodyText:string>>>")

# Publication instants are written as yyyy-MM-ddTHH:mm:ssZ (UTC).
INSTANT_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"

ARTICLE_COLUMNS = ["response_id", "pos", "article_id", "section", "headline", "body",
                   "published_at"]


def _parsed(responses: DataFrame) -> DataFrame:
    doc = strict_json(F.col("body"))
    is_object = doc.isNotNull() & F.col("body").rlike(r"^\s*\{")
    return responses.select("response_id", "fetched_at", is_object.alias("is_object"),
                            F.when(is_object, doc).alias("doc"))


def publication_instant(text: F.Column) -> F.Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` to a UTC timestamp, null for any other form."""
    return F.when(text.rlike(INSTANT_LAYOUT),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def split_feed(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(articles, quarantine) from raw ``feed_responses`` rows.

    Articles: one row per element of ``response.results`` with its 0-based
    ``pos``, plus the response's ``fetched_at`` for ordering and merging.
    Quarantine: ``(response_id, reason)`` for bodies that are not JSON objects.
    """
    parsed = _parsed(responses)
    results = F.try_variant_get(F.col("doc"), "$.response.results", RESULTS_SCHEMA)
    articles = (parsed.where("is_object")
                .select("response_id", "fetched_at", F.posexplode(results).alias("pos", "r"))
                .select("response_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
                        F.col("r.id").alias("article_id"),
                        F.col("r.sectionName").alias("section"),
                        F.col("r.fields.headline").alias("headline"),
                        F.col("r.fields.bodyText").alias("body"),
                        publication_instant(F.col("r.webPublicationDate")).alias("published_at")))
    quarantine = (parsed.where(~F.col("is_object"))
                  .select("response_id", F.lit("body is not a JSON object").alias("reason")))
    return articles, quarantine


def feed_articles(responses: DataFrame) -> DataFrame:
    """One row per returned article, with ``fetched_at`` of its response."""
    return split_feed(responses)[0]


def read_response_files(spark, path: str) -> DataFrame:
    """Saved response documents, one JSON file each, as ``feed_responses`` rows.

    ``response_id`` is a hash of the file's path and ``fetched_at`` its
    modification time; ``from_date``/``to_date`` are unknown for loose files.
    """
    files = spark.read.option("wholetext", "true").text(path)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("response_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(None).cast("date").alias("from_date"),
        F.lit(None).cast("date").alias("to_date"),
        F.col("value").alias("body"))
