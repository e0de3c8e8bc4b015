"""Article classifier jobs: model selection, final fit, accuracy, model comparison.

The article classifier predicts an article's category (section) from its text.

* ``svm_news_classifier`` / ``logistic_news_classifier`` - hold out a seeded
  10% test split, pick n-gram sizes and IDF use by stratified 3-fold
  cross-validation on the training rows (features are refitted inside every
  fold), refit the best pipeline on all training rows and report accuracy on
  the training rows, the test rows and all rows.
* ``text_grid_search`` - the six candidates with their mean fold accuracy.
* ``compare_news_models`` - five-fold accuracy of the SVM and logistic
  regression on sublinear TF-IDF features learned inside each fold.
* ``classify_stream`` - the final SVM applied to decoded topic messages as
  they arrive.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from plexus.operators import text as X
from plexus.session import run_folder
from plexus.sources.tables import read_table, table_path

SPLIT_SEED = 5
TEST_FRACTION = 0.1
SEARCH_FOLDS = 3
COMPARE_FOLDS = 5
FOLD_SEED = 0
SVM_COST = 1.0
LOGISTIC_COST = 1e5
COMPARE_LOGISTIC_COST = 1.0
COMPARE_MIN_DF = 5
# Labelled articles that a classifier is fitted on, at most: a seeded sample by doc_id.
FITTING_ROWS = 20_000

# Candidates in the order they are listed: n-gram sizes, then IDF on before off.
CANDIDATES = [(1, 1, True), (1, 1, False), (1, 2, True), (1, 2, False), (2, 2, True),
              (2, 2, False)]

CANDIDATE_SCHEMA = T.StructType([
    T.StructField("ngram_lo", T.IntegerType(), False),
    T.StructField("ngram_hi", T.IntegerType(), False),
    T.StructField("use_idf", T.BooleanType(), False),
    T.StructField("mean_accuracy", T.DoubleType(), False),
    T.StructField("is_best", T.BooleanType(), False),
])

FOLD_SCHEMA = T.StructType([
    T.StructField("model", T.StringType(), False),
    T.StructField("fold", T.IntegerType(), False),
    T.StructField("accuracy", T.DoubleType(), False),
])


@dataclass
class ClassifierRun:
    """Everything a classifier job produces."""

    candidates: DataFrame
    accuracy: DataFrame
    model: PipelineModel


def labelled_articles(articles: DataFrame) -> DataFrame:
    """``(doc_id, text, category)`` for articles with text and a category."""
    return (articles.where(F.col("text").isNotNull() & F.col("category").isNotNull())
            .select("doc_id", "text", "category"))


def _label_indexer(rows: DataFrame) -> StringIndexerModel:
    return StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep",
                         stringOrderType="alphabetAsc").fit(rows)


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles")


def model_summary(fold_scores: DataFrame) -> DataFrame:
    """Mean accuracy per model and over all (``model`` null) folds."""
    return fold_scores.rollup("model").agg(F.avg("accuracy").alias("mean_accuracy"))
