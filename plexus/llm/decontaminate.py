"""Removal of benchmark passages from training documents.

Words are runs of letters and digits (ASCII) and of characters beyond ASCII,
with A-Z lower-cased. Every run of ``words`` consecutive words of a benchmark
item is a window; a shorter item is one window. A document word is hit if it
lies inside an occurrence of any window. The hashes of all windows form a set
that is broadcast while it is small and joined by a shuffle beyond that; its
hits are then confirmed on the words themselves.

Null texts have no words, in documents and items alike. Items with a null id
still mark hits but are not listed. Repeated items count once. Documents are
told apart by doc_id; rows that share one share their hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm.common import ASCII_UPPER, read, unused_name

WINDOW_WORDS = 10
# Windows whose hashes are sent to every executor, at most (about 100 bytes each).
BROADCAST_WINDOWS = 500_000
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The normalised words of a text."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ASCII_UPPER, ASCII_UPPER.lower())
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def benchmark_windows(items: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """(hash, size, window, item_ids) for every distinct window of ``items`` (item_id, text)."""
    split = items.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
    split = split.where(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(words)))
    windows = split.select("item_id", "size", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - F.col("size") + 1),
        lambda start: F.slice("words", start, F.col("size")))).alias("window"))
    return (windows.groupBy("size", "window").agg(F.collect_set("item_id").alias("item_ids"))
            .withColumn("hash", F.xxhash64("window")))


def _run_hashes(words: str, size: int) -> Column:
    """The hash of the run of ``size`` words, or as many as are left, that starts at each word."""
    return F.transform(F.sequence(F.lit(1), F.size(words)), lambda start: F.xxhash64(F.slice(words, start, size)))


def mark_passages(docs: DataFrame, items: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with new columns n_words, hit_words (their numbers, from 1) and hit_items."""
    docs = docs.drop("n_words", "hit_words", "hit_items")
    windows = benchmark_windows(items, words)
    sizes = {row["size"]: row["count"] for row in windows.groupBy("size").count().collect()}
    if sum(sizes.values()) <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    split = docs.select(F.col("doc_id").alias("_doc"), words_of(F.col("text")).alias("_words"))
    # The outer form keeps Spark from hashing every run twice to filter empty texts first.
    hashes = F.when(F.size("_words") > 0, F.concat(*(_run_hashes("_words", size) for size in sorted(sizes) or [words])))
    runs = split.select("_doc", F.size("_words").alias("_n"), F.posexplode_outer(hashes).alias("at", "hash"))
    hits = (runs.join(windows, "hash")
            .select("_doc", F.struct((F.col("at") % F.col("_n") + 1).alias("start"), "size", "window", "item_ids").alias("hit"))
            .groupBy("_doc").agg(F.collect_set("hit").alias("_hits")))

    holder, own, found = (unused_name(docs, stem) for stem in ("_doc", "_words", "_hits"))
    joined = (docs.join(hits.toDF(holder, found), F.col("doc_id").eqNullSafe(F.col(holder)), "left")
              .withColumn(own, words_of(F.col("text")))
              .withColumn(found, F.filter(F.coalesce(found, F.array()), lambda hit: (
                  F.slice(own, hit["start"], hit["size"]) == hit["window"]))))
    return joined.select(
        *(docs[name] for name in docs.columns), F.size(own).cast("long").alias("n_words"),
        F.array_distinct(F.flatten(F.transform(found, lambda hit: F.sequence(
            hit["start"], hit["start"] + hit["size"] - 1)))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.col(found)["item_ids"]))).alias("hit_items"))


def remove_passages(marked: DataFrame) -> DataFrame:
    """Take the hit words, each with what separates it from the next, out of ``text``."""
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    found, between = F.regexp_extract_all("text", F.lit(word), F.lit(0)), F.split("text", word)
    kept = F.array_except(F.sequence(F.lit(1), F.col("n_words").cast("int")), F.col("hit_words"))
    words, gaps = unused_name(marked, "_found"), unused_name(marked, "_between")
    cut = marked.withColumns({
        words: F.when(F.size("hit_words") > 0, found), gaps: F.when(F.size("hit_words") > 0, between)})
    text = F.concat(F.get(gaps, F.lit(0)), F.array_join(F.transform(
        kept, lambda at: F.concat(F.get(words, at - 1), F.get(gaps, at))), ""))
    return cut.withColumn("text", F.when(F.size("hit_words") > 0, text).otherwise(F.col("text"))).drop(
        words, gaps, "n_words", "hit_words", "hit_items")


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words, words hit by benchmark passages, and the items hit, for every document."""
    marked = mark_passages(read(spark, sf_dir, "documents", "doc_id", "text"),
                           read(spark, sf_dir, "benchmark", "item_id", "text"))
    return marked.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))
