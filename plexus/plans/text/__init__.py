"""Article text jobs: cleaning, tokens, n-grams, term statistics, TF-IDF, splits.

Query functions take ``(spark, data_dir)`` and read the ``articles`` table.
Long-form results (one row per document and term) are exact and are what the
classifiers' vector features are checked against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from plexus.operators import text as X
from plexus.sources.tables import read_table

SPLIT_SEED = 5
TEST_FRACTION = 0.1
SAMPLE_SEED = 0
SAMPLE_SIZE = 10
FOLDS = 5
SUBLINEAR_MIN_DF = 5
RELATED = 10
KEYWORDS = 10
KEYWORD_MIN_DF = 5


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles")


def clean_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text without line breaks, digits and quotes, stripped and lower-cased."""
    return X.cleaned_articles(_articles(spark, data_dir))


def article_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of articles per category label (null is its own label)."""
    return _articles(spark, data_dir).groupBy("category").agg(F.count("*").alias("n_articles"))


def section_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that best tell each news section from the others."""
    return X.class_keywords(_articles(spark, data_dir), KEYWORDS, KEYWORD_MIN_DF)


def tokenize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of each article."""
    return X.tokens(_articles(spark, data_dir))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each article without English stop words."""
    words = X.english_stop_words(spark)
    toks = X.tokens(_articles(spark, data_dir))
    return toks.select("doc_id", X.drop_words(F.col("tokens"), words).alias("tokens"))


def article_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigrams then bigrams of each article's tokens."""
    toks = X.tokens(_articles(spark, data_dir))
    return toks.select("doc_id", X.ngram_column(F.col("tokens"), 1, 2).alias("ngrams"))



def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every vocabulary term in every cleaned article."""
    return X.term_counts(X.documents(_articles(spark, data_dir)))


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary with its document frequency and the document count."""
    docs = X.documents(_articles(spark, data_dir))
    n_docs = docs.count()
    return X.document_frequency(X.raw_term_counts(docs)).withColumn(
        "n_docs", F.lit(n_docs).cast("bigint"))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length TF-IDF weight of every term of every cleaned article."""
    docs = X.documents(_articles(spark, data_dir))
    return X.tfidf(docs, docs.count())


def sublinear_documents(articles: DataFrame, stop_words: list[str]) -> DataFrame:
    """Uncleaned tokens minus stop words, as unigrams and bigrams."""
    return X.documents(articles, 1, 2, clean=False, stop_words=stop_words)


def sublinear_tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sublinear TF-IDF over unigrams and bigrams without stop words, min_df 5."""
    docs = sublinear_documents(_articles(spark, data_dir), X.english_stop_words(spark))
    return X.tfidf(docs, docs.count(), min_df=SUBLINEAR_MIN_DF, sublinear=True)


def sublinear_matrix_shape(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """(documents, kept terms) of the model-comparison feature matrix."""
    docs = sublinear_documents(_articles(spark, data_dir), X.english_stop_words(spark))
    return X.matrix_shape(docs, SUBLINEAR_MIN_DF)
