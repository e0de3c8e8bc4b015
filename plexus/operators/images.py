"""Labelled digit images: validation, model inputs, scoring, training and clustering.

Images are rows of 784 pixel values (28 x 28, row-major, 0-255) with a digit
label. Validation and preparation are column expressions; models are Spark
ML estimators over a ``features`` vector built with ``array_to_vector``.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import DecisionTreeClassifier, MultilayerPerceptronClassifier
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDE = 28
PIXELS = SIDE * SIDE
CLASSES = 10
# Images that one task works on, about. Their vectors take some 300 MB.
IMAGES_IN_TASK = 50_000


def validity_reason(pixels: Column, label: Column) -> Column:
    """Null for a well-formed image, else why it is not."""
    return (F.when(pixels.isNull(), F.lit("missing pixels"))
            .when(F.size(pixels) != PIXELS, F.lit("wrong pixel count"))
            .when(F.exists(pixels, lambda p: p.isNull()), F.lit("missing pixel value"))
            .when(F.exists(pixels, lambda p: (p < 0) | (p > 255)), F.lit("pixel out of range"))
            .when(label.isNull(), F.lit("missing label"))
            .when(~label.between(0, CLASSES - 1), F.lit("label out of range")))


def validate_images(images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows as stored, quarantined ``image_id, reason``)."""
    tagged = images.withColumn("reason", validity_reason(F.col("pixels"), F.col("label")))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    return valid, tagged.where(F.col("reason").isNotNull()).select("image_id", "reason")


def deal_images(images: DataFrame) -> DataFrame:
    """``images`` in tasks of about ``IMAGES_IN_TASK`` rows, if there are more than one task takes.

    Files hold pixels so tightly that one small part of a file can make many
    gigabytes of vectors. Larger tables have at least one task for each core.
    """
    count = images.count()
    if count <= IMAGES_IN_TASK:
        return images
    tasks = max(images.sparkSession.sparkContext.defaultParallelism, math.ceil(count / IMAGES_IN_TASK))
    return images.repartition(tasks, "image_id").sortWithinPartitions("image_id")


def prepare_images(valid: DataFrame) -> DataFrame:
    """``(image_id, features, label, one_hot)``: pixels / 255 and a one-hot label."""
    return valid.select(
        "image_id",
        F.transform("pixels", lambda p: p / F.lit(255.0)).alias("features"),
        "label",
        F.transform(F.sequence(F.lit(0), F.lit(CLASSES - 1)),
                    lambda i: F.when(i == F.col("label"), 1).otherwise(0)).alias("one_hot"))


def with_vector(prepared: DataFrame) -> DataFrame:
    """``(image_id, label, vec)``: the unit-interval pixels as an ML vector."""
    return prepared.select("image_id", "label", array_to_vector("features").alias("vec"))


def band_logits(pixels: Column, band: int = 78) -> Column:
    """Stand-in class scores: the sum of each class's pixel band over 255."""
    return F.array(*[
        F.aggregate(F.slice(pixels, c * band + 1, band), F.lit(0.0),
                    lambda acc, p: acc + p) / F.lit(255.0)
        for c in range(CLASSES)])


def argmax(values: Column) -> Column:
    """0-based position of the largest value, the smallest position on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def log_sum_exp(values: Column) -> Column:
    """``ln(sum(exp(v)))`` computed from the shifted values, without overflow."""
    top = F.array_max(values)
    return top + F.log(F.aggregate(values, F.lit(0.0), lambda acc, v: acc + F.exp(v - top)))


def evaluate_logits(scored: DataFrame, logits: str = "logits", label: str = "label") -> DataFrame:
    """One row ``(n, n_correct, accuracy, mean_loss)`` of class scores against labels."""
    z = F.col(logits)
    correct = (argmax(z) == F.col(label)).cast("long")
    loss = log_sum_exp(z) - F.element_at(z, F.col(label) + 1)
    return (scored.agg(F.count("*").alias("n"), F.sum(correct).alias("n_correct"),
                       F.avg(loss).alias("mean_loss"))
            .select("n", F.coalesce("n_correct", F.lit(0)).cast("bigint").alias("n_correct"),
                    (F.col("n_correct") / F.col("n")).alias("accuracy"), "mean_loss"))


def fit_decision_tree(train: DataFrame, max_depth: int = 10, seed: int = 1):
    return DecisionTreeClassifier(featuresCol="vec", labelCol="label", maxDepth=max_depth,
                                  seed=seed).fit(train.withColumn("label", F.col("label").cast("double")))


def fit_mlp(train: DataFrame, hidden: tuple[int, ...] = (256, 256), max_iter: int = 100,
            seed: int = 1):
    """Feed-forward network 784 - hidden - 10 with softmax output, trained by L-BFGS."""
    layers = [PIXELS, *hidden, CLASSES]
    return MultilayerPerceptronClassifier(featuresCol="vec", labelCol="label", layers=layers,
                                          maxIter=max_iter, seed=seed).fit(
        train.withColumn("label", F.col("label").cast("double")))


def probability_report(scored: DataFrame, split_col: str = "split") -> DataFrame:
    """``(split, n, accuracy, mean_loss)`` from a probability vector per row."""
    probs = vector_to_array("probability")
    p_label = F.element_at(probs, F.col("label").cast("int") + 1)
    correct = (argmax(probs) == F.col("label").cast("int")).cast("double")
    return (scored.groupBy(split_col)
            .agg(F.count("*").alias("n"), F.avg(correct).alias("accuracy"),
                 F.avg(-F.log(F.greatest(p_label, F.lit(1e-300)))).alias("mean_loss"))
            .withColumnRenamed(split_col, "split"))


def kmeans(vectors: DataFrame, k: int = 10, seed: int = 1, max_iter: int = 20):
    return KMeans(featuresCol="vec", predictionCol="cluster", k=k, seed=seed,
                  maxIter=max_iter).fit(vectors)


def bisecting_kmeans(vectors: DataFrame, k: int = 10, seed: int = 1, max_iter: int = 20):
    """Divisive hierarchical clustering: clusters split top-down until k remain."""
    return BisectingKMeans(featuresCol="vec", predictionCol="cluster", k=k, seed=seed,
                           maxIter=max_iter).fit(vectors)
