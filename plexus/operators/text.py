"""Article text in long form: tokens, n-grams, term counts, document frequency, TF-IDF.

Term statistics are computed as DataFrame aggregations over exploded terms:
``(doc_id, term)`` counts are reduced map-side before the shuffle (for TF-IDF,
whole documents are dealt to tasks of bounded size and counted there), document
frequencies are reduced per term the same way (a term found in every document
costs one row per partition, not one per document), and each document's norm
is a sum over its own terms. Weights follow the smoothed IDF
``ln((1 + N) / (1 + df)) + 1`` with rows scaled to unit Euclidean length.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plexus.functions.text import clean_text, word_tokens

# Documents whose terms one task holds, about.
DOCUMENTS_IN_TASK = 1_000


def english_stop_words(spark: SparkSession) -> list[str]:
    """Spark ML's built-in English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover
    return StopWordsRemover.loadDefaultStopWords("english")


def with_text(articles: DataFrame) -> DataFrame:
    """Articles whose text is present (empty text stays)."""
    return articles.where(F.col("text").isNotNull())


def cleaned_articles(articles: DataFrame) -> DataFrame:
    """``(doc_id, clean_text, category)`` for articles with text."""
    return with_text(articles).select("doc_id", clean_text(F.col("text")).alias("clean_text"),
                                      "category")


def tokens(articles: DataFrame, text_col: str = "text") -> DataFrame:
    """``(doc_id, tokens)``: lower-cased word tokens, repeats kept."""
    return (articles.where(F.col(text_col).isNotNull())
            .select("doc_id", word_tokens(F.col(text_col)).alias("tokens")))


def drop_words(tokens_col: Column, words: Iterable[str]) -> Column:
    """Tokens in order without any occurrence of ``words`` (repeats of others stay)."""
    stop = sorted(set(words or []))
    if not stop:
        return tokens_col
    return F.filter(tokens_col, lambda t: ~t.isin(stop))


def ngram_column(tokens_col: Column, lo: int, hi: int) -> Column:
    """All size-``lo`` grams, then size lo+1, ... up to ``hi``, each joined by a space."""
    if not 1 <= lo <= hi:
        raise ValueError("n-gram sizes need 1 <= lo <= hi")
    parts = []
    for size in range(lo, hi + 1):
        if size == 1:
            parts.append(tokens_col)
            continue
        count = F.size(tokens_col) - size + 1
        starts = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(
            F.array().cast("array<int>"))
        parts.append(F.transform(starts, lambda i: F.array_join(F.slice(tokens_col, i, size), " ")))
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def documents(articles: DataFrame, lo: int = 1, hi: int = 1, clean: bool = True,
              stop_words: Iterable[str] | None = None) -> DataFrame:
    """``(doc_id, terms)`` per article with text: optional cleaning, stop words, n-grams.

    Tokens are computed in their own projection, so the n-gram expression,
    which reads the token array several times, never re-tokenizes.
    """
    text = clean_text(F.col("text")) if clean else F.col("text")
    toks = word_tokens(text)
    if stop_words:
        toks = drop_words(toks, stop_words)
    staged = with_text(articles).select("doc_id", toks.alias("_tokens"))
    return staged.select("doc_id", ngram_column(F.col("_tokens"), lo, hi).alias("terms"))


def raw_term_counts(docs: DataFrame) -> DataFrame:
    """``(doc_id, term, n)`` over all terms of each document.

    ``explode_outer`` plus an explicit null filter is used instead of
    ``explode``: for ``explode`` the optimizer infers a ``size(terms) > 0``
    filter and pushes it below the projection, inlining the tokenizer into the
    n-gram lambda so it would run once per n-gram instead of once per text.
    """
    return (docs.select("doc_id", F.explode_outer("terms").alias("term"))
            .where(F.col("term").isNotNull())
            .groupBy("doc_id", "term").agg(F.count("*").alias("n")))


def document_frequency(counts: DataFrame, min_df: int = 1) -> DataFrame:
    """``(term, df)`` for terms in at least ``min_df`` documents."""
    df = counts.groupBy("term").agg(F.count("*").alias("df"))
    return df.where(F.col("df") >= min_df) if min_df > 1 else df


def term_counts(docs: DataFrame, min_df: int = 1) -> DataFrame:
    """``(doc_id, term, n)`` restricted to the vocabulary of ``min_df``."""
    counts = raw_term_counts(docs)
    if min_df <= 1:
        return counts
    vocab = document_frequency(counts, min_df).select("term")
    return counts.join(vocab, "term", "left_semi")


def tfidf(docs: DataFrame, n_docs: int, min_df: int = 1, use_idf: bool = True,
          sublinear: bool = False) -> DataFrame:
    """``(doc_id, term, weight)``: unit-length TF-IDF rows in long form.

    ``n_docs`` is the number of documents N (documents without terms count).
    It also sets the number of tasks. Files and shuffled blocks hold terms so
    tightly that tasks cut by size would have to count and sort on disk.
    """
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(n_docs / DOCUMENTS_IN_TASK))
    counts = raw_term_counts(docs.repartition(tasks, "doc_id"))
    df = document_frequency(counts, min_df)
    tf = (1.0 + F.log(F.col("n"))) if sublinear else F.col("n").cast("double")
    if use_idf:
        idf = F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + 1.0
        weighted = counts.join(df, "term").select("doc_id", "term", (tf * idf).alias("raw"))
    elif min_df > 1:
        weighted = counts.join(df.select("term"), "term", "left_semi").select(
            "doc_id", "term", tf.alias("raw"))
    else:
        weighted = counts.select("doc_id", "term", tf.alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("doc_id")))
    return weighted.repartition(tasks, "doc_id").select("doc_id", "term", (F.col("raw") / norm).alias("weight"))


def matrix_shape(docs: DataFrame, min_df: int) -> tuple[int, int]:
    """(documents, kept terms) of the document-by-term matrix; two counts."""
    n_terms = document_frequency(raw_term_counts(docs), min_df).count()
    return docs.count(), n_terms


def class_keywords(articles: DataFrame, k: int, min_df: int) -> DataFrame:
    """(category, word_rank, word, n_in, n_out, score): the k words most typical of each category.

    The score is the chi-square statistic of documents in or outside the
    category that hold the word or not. Only words that are more frequent inside
    and that ``min_df`` documents hold take part; repeats within a document
    don't count. Articles without text or category are left out.
    """
    known = articles.where(F.col("text").isNotNull() & F.col("category").isNotNull())
    sizes = known.groupBy("category").agg(F.count("*").alias("size"))
    total = sizes.agg(F.sum("size").alias("n"))
    words = known.select("category", F.array_distinct(word_tokens(clean_text(F.col("text")))).alias("words"))
    held = (words.select("category", F.explode_outer("words").alias("word")).where(F.col("word").isNotNull())
            .groupBy("category", "word").agg(F.count("*").alias("a")))
    frequent = held.groupBy("word").agg(F.sum("a").alias("df")).where(F.col("df") >= min_df)
    # One row for each category, and one for the total.
    cells = (held.join(frequent, "word").join(F.broadcast(sizes.join(F.broadcast(total))), "category")
             .withColumn("b", F.col("df") - F.col("a")).withColumn("c", F.col("size") - F.col("a"))
             .withColumn("d", F.col("n") - F.col("size") - F.col("b"))
             .withColumn("apart", F.col("a") * F.col("d") - F.col("b") * F.col("c")).where("apart > 0"))
    n, apart, a, b, c, d = (F.col(name).cast("double") for name in ("n", "apart", "a", "b", "c", "d"))
    order = Window.partitionBy("category").orderBy(F.desc("score"), "word")
    return (cells.withColumn("score", n * apart * apart / ((a + b) * (c + d) * (a + c) * (b + d)))
            .withColumn("word_rank", F.row_number().over(order)).where(F.col("word_rank") <= k)
            .select("category", "word_rank", "word", F.col("a").alias("n_in"), F.col("b").alias("n_out"), "score"))
