"""Prepare a document table for training: filter, deduplicate, decontaminate, encode.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before kept and the folder of tables, and returns the documents it
keeps; the last one returns their token ids. ``run`` applies them in turn and
writes every step's result to the shared checkpoint folder.

Null and empty texts pass every filter and end as documents without ids. Rows
that repeat a document's id and text are kept or dropped together. Columns of
the documents come through unchanged whatever their names, except for texts and
their lengths in ``n_chars``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm import bpe, decontaminate, line_dedup, near_dedup, toxicity
from plexus.llm.common import read, stored, unused_name
from plexus.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learned from the labelled ones does not call toxic."""
    model = toxicity.fit_on_labels(read(spark, sf_dir, "documents", "doc_id", "text"),
                                   read(spark, sf_dir, "labels", "doc_id", "toxic"))
    return _without_added(docs, ["toxicity"], lambda own: toxicity.score_toxicity(own, model).where(
        F.col("toxicity") < toxicity.TOXIC_SCORE))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that others repeat; a document may become empty."""
    index = line_dedup.build_index(docs)
    return _recounted(_without_added(docs, ["n_lines", "n_dropped"], lambda own: line_dedup.drop_repeated_lines(own, index)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.keep_first_of_groups(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that they share with the benchmark."""
    items = read(spark, sf_dir, "benchmark", "item_id", "text")
    return _recounted(_without_added(docs, ["n_words", "hit_words", "hit_items"], lambda own: decontaminate.remove_passages(
        decontaminate.mark_passages(own, items))))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids): the token ids of every document."""
    return bpe.encode_texts(docs, bpe.read_ranks())


def _without_added(docs: DataFrame, added: list[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` of ``docs`` without the columns that it adds; those of ``docs`` with the same names stay."""
    aside = {name: unused_name(docs, f"{name}_") for name in docs.columns if name.lower() in added}
    done = step(docs.withColumnsRenamed(aside)).drop(*added)
    return done.withColumnsRenamed({other: name for name, other in aside.items()})


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicate dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that pass every stage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
