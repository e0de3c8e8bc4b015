"""Digit-image jobs: validation, preparation, classifiers, clustering, evaluation.

Query functions take ``(spark, data_dir)`` and read the ``images`` table; scoring
also reads ``networks``.
Holdouts are seeded by ``image_id`` only, so they do not depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plexus.operators import cnn as C
from plexus.operators import images as I
from plexus.sources.tables import SCHEMAS, read_table

TREE_DEPTH = 10
TREE_TEST_FRACTION = 0.2
MLP_TEST_FRACTION = 1.0 / 7.0
SEED = 1
CLUSTERS = 10
KMEANS_MAX_ITER = 20
MLP_MAX_ITER = 100

HISTORY_SCHEMA = T.StructType([
    T.StructField("iteration", T.IntegerType(), False),
    T.StructField("loss", T.DoubleType(), False),
])


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.validate_images(read_table(spark, data_dir, "images"))[0]


def _vectors(images: DataFrame) -> DataFrame:
    """The vectors of the valid images, dealt into tasks of bounded size."""
    return I.with_vector(I.prepare_images(I.validate_images(I.deal_images(images))[0]))


def validate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed images, as stored."""
    return _valid(spark, data_dir)


def prepare_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-interval pixels and one-hot labels of every valid image."""
    return I.prepare_images(_valid(spark, data_dir))


def evaluate_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and mean cross-entropy of pixel-band class scores."""
    valid = _valid(spark, data_dir)
    return I.evaluate_logits(valid.select(I.band_logits(F.col("pixels")).alias("logits"), "label"))


def kmeans_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means (k = 10) cluster of every valid image."""
    vectors = _vectors(read_table(spark, data_dir, "images")).cache()
    model = I.kmeans(vectors, CLUSTERS, SEED, KMEANS_MAX_ITER)
    return model.transform(vectors).select("image_id", F.col("cluster").cast("int"))


def hierarchical_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divisive hierarchical (bisecting k-means) cluster of every valid image."""
    vectors = _vectors(read_table(spark, data_dir, "images")).cache()
    model = I.bisecting_kmeans(vectors, CLUSTERS, SEED, KMEANS_MAX_ITER)
    return model.transform(vectors).select("image_id", F.col("cluster").cast("int"))


def cnn_digit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities and the most likely class of every valid image, by the newest stored network.

    A network's work by far exceeds the reading of its images, so they are
    dealt to all cores however few files hold them.
    """
    network = C.newest_network(read_table(spark, data_dir, "networks"))
    images = _valid(spark, data_dir)
    tasks = max(spark.sparkContext.defaultParallelism, images.rdd.getNumPartitions())
    scored = C.score_images(I.prepare_images(images.repartition(tasks)), [*network, {"kind": "softmax"}], "probabilities")
    return scored.select("image_id", "label", "prediction", "probabilities")


@dataclass
class NetworkRun:
    report: DataFrame
    history: DataFrame
    model: object


def run_validate_images(spark: SparkSession, images_path: str, output: str) -> dict:
    """Write well-formed images and the quarantined ids with their reason."""
    valid, quarantine = I.validate_images(spark.read.schema(SCHEMAS["images"]).parquet(images_path))
    valid.write.parquet(f"{output}/images")
    quarantine.write.parquet(f"{output}/quarantine")
    return {"n_quarantined": spark.read.parquet(f"{output}/quarantine").count()}
