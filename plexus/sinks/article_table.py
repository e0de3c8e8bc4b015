"""A persistent article table keyed by ``article_id`` with idempotent upserts.

The table is stored copy-on-write in hash buckets of ``article_id``. A merge
rewrites only the buckets its batch touches: it reads those buckets of the
current version, keeps the winning occurrence per article (latest fetch, then
larger response id, then smaller position) and writes them as a new version.
A small manifest, appended only after the data is written, says which version
and folder hold each bucket. Every attempt writes to a folder of its own, so a
merge that dies half-way leaves the previous version in force and the next one
unhindered. Re-merging a batch already merged
produces the same rows, so merges can be retried safely.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plexus.operators.news import latest_articles

TABLE_SCHEMA = T.StructType([
    T.StructField("article_id", T.StringType(), False),
    T.StructField("section", T.StringType(), True),
    T.StructField("headline", T.StringType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("published_at", T.TimestampType(), True),
    T.StructField("response_id", T.LongType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("pos", T.IntegerType(), True),
])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("bucket", T.IntegerType(), False),
    T.StructField("version", T.LongType(), False),
    T.StructField("folder", T.StringType(), False),
    T.StructField("buckets", T.IntegerType(), False),
])

# Files that each bucket is written to in parallel, at most.
FILES_PER_BUCKET = 16


class ArticleTable:
    """Upsert target at ``path`` with ``buckets`` hash buckets.

    The bucket count is fixed by the first merge and stored with the table;
    opening it again with another count changes nothing. A merge rewrites whole
    buckets, so large tables want more of them (each a few hundred megabytes).
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        manifest = self._manifest()
        stored = manifest.select("buckets").first() if manifest is not None else None
        self.buckets = stored["buckets"] if stored else buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("article_id"), F.lit(self.buckets)).cast("int")

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.path}/_manifest")
        except AnalysisException:
            return None

    def _current(self) -> dict[int, tuple[int, str]]:
        """Version and folder holding each bucket; at most ``buckets`` rows reach the driver."""
        manifest = self._manifest()
        if manifest is None:
            return {}
        latest = manifest.groupBy("bucket").agg(F.max(F.struct("version", "folder")).alias("newest"))
        return {row.bucket: tuple(row.newest) for row in latest.collect()}

    def _version(self) -> int:
        return max((version for version, _ in self._current().values()), default=0)

    def read(self, only_buckets: list[int] | None = None) -> DataFrame:
        """The table's current rows (optionally only some buckets)."""
        current = self._current()
        wanted = current if only_buckets is None else {
            b: v for b, v in current.items() if b in set(only_buckets)}
        paths = [f"{self.path}/{folder}/bucket={b}" for b, (_, folder) in sorted(wanted.items())]
        if not paths:
            return self.spark.createDataFrame([], TABLE_SCHEMA)
        return self.spark.read.schema(TABLE_SCHEMA).parquet(*paths)

    def merge(self, articles: DataFrame) -> int:
        """Upsert feed-article occurrences; returns the new version number.

        ``articles`` needs ``article_id, section, headline, body, published_at,
        response_id, fetched_at, pos``.
        """
        incoming = latest_articles(articles.select(*TABLE_SCHEMA.fieldNames()))
        incoming = incoming.withColumn("bucket", self._bucket()).cache()
        touched = [row.bucket for row in incoming.select("bucket").distinct().collect()]
        if not touched:
            incoming.unpersist()
            return self._version()
        version = self._version() + 1
        folder = f"v={version}-{uuid.uuid4().hex}"
        existing = self.read(touched).withColumn("bucket", self._bucket())
        merged = latest_articles(existing.unionByName(incoming).drop("bucket"))
        (merged.withColumn("bucket", self._bucket())
         .select(*TABLE_SCHEMA.fieldNames(), "bucket")
         .repartition("bucket", F.pmod(F.xxhash64("article_id", F.lit(1)), F.lit(FILES_PER_BUCKET)))
         .write.partitionBy("bucket").parquet(f"{self.path}/{folder}"))
        entries = self.spark.createDataFrame(
            [(b, version, folder, self.buckets) for b in touched], MANIFEST_SCHEMA)
        entries.write.mode("append").parquet(f"{self.path}/_manifest")
        incoming.unpersist()
        return version
