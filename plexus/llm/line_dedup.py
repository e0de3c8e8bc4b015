"""Reversible removal of lines that many documents share.

A line's key is the line without ASCII white space at both ends and with A-Z
lower-cased. Keys of at least ``min_chars`` characters that ``min_docs`` or more
documents hold are repeated; they stay only in the newest document (largest
doc_id) that holds them.

The index behind this grows and shrinks with the corpus. It keeps an exact
table of references (which document holds which key) and of reference counts,
and one cuckoo filter of the repeated keys for each shard of the key space.
The filters tell most lines apart from repeated ones in two bytes a key, so
only likely hits meet the exact table. Adding documents counts keys up and
fills filters; removing documents counts them down and empties filters again.

Null texts count as empty, which is one empty line. Every row is a document of
its own; rows that share the largest doc_id all keep the line. Null doc_ids
count as older than any other. Further columns are kept and never looked at.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm.common import ASCII_SPACE, read, stored, with_fields, unused_name
from plexus.llm.cuckoo import CuckooFilter

MIN_DOCS = 3
MIN_CHARS = 20
# References that one task checks against one filter, about.
GROUP_ROWS = 500_000
# Texts turned into references or cleaned at once.
ROWS_AT_ONCE = 2_000

CHANGES = "shard int, change string, hash long"
FILTERS = "shard int, filter binary"


@dataclass(frozen=True)
class LineIndex:
    """References (doc_id, key), counts (key, n_docs, newest) and filters (shard, filter)."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int = MIN_DOCS
    min_chars: int = MIN_CHARS


def _line_keys(text: bytes, min_chars: int) -> list[bytes | None]:
    """The 16-byte key of every line, None for lines too short to be compared."""
    from xxhash import xxh3_128_digest

    keys = []
    for line in text.lower().split(b"\n"):
        line = line.strip(ASCII_SPACE)
        short = len(line) < min_chars or (
            len(line) < 4 * min_chars and not line.isascii() and len(line.decode("utf-8", "replace")) < min_chars)
        keys.append(None if short else xxh3_128_digest(line))
    return keys


def line_references(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, key) for every distinct comparable line of each document."""
    def refer(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                ids, texts = whole.slice(start, ROWS_AT_ONCE).columns
                keys = [set(_line_keys(text or b"", min_chars)) - {None} for text in texts.to_pylist()]
                rows = np.repeat(np.arange(len(keys)), [len(found) for found in keys])
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(rows)), pa.array([key for found in keys for key in found], pa.binary())],
                    names=["doc_id", "key"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        refer, "doc_id long, key binary")


def _count(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("newest"))


def _shard(key: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


def _updated_filters(filters: DataFrame | None, keys: DataFrame, shards: int) -> DataFrame:
    """Filters after changes. ``keys`` (key, change) holds all repeated keys before and after:
    change is 'stays', 'comes' or 'goes'."""
    changes = keys.select(_shard(F.col("key"), shards).alias("shard"), "change",
                          F.xxhash64("key", F.lit(1)).alias("hash"))
    if filters is None:
        filters = keys.sparkSession.createDataFrame([], FILTERS)

    def update(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        shard = (old if len(old) else new)["shard"].iloc[:1]
        by = {change: rows.to_numpy().view(np.uint64) for change, rows in new.groupby("change")["hash"]}
        none = np.zeros(0, np.uint64)
        comes, after = by.get("comes", none), np.concatenate([by.get("stays", none), by.get("comes", none)])
        if len(old):
            made = CuckooFilter.from_bytes(old["filter"].iloc[0])
            made.delete(by.get("goes", none))
            if not made.insert(comes):
                made = CuckooFilter.of(after)
        else:
            made = CuckooFilter.of(after)
        return pd.DataFrame({"shard": shard.to_numpy(), "filter": [made.to_bytes()]})

    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(update, FILTERS)


def build_index(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                shards: int | None = None) -> LineIndex:
    """Index the lines of ``docs`` (doc_id, text)."""
    references = stored(line_references(docs, min_chars), "line-references")
    counts = stored(_count(references), "line-counts")
    repeated = counts.where(F.col("n_docs") >= min_docs).select("key", F.lit("comes").alias("change"))
    shards = shards or 8 + repeated.count() // GROUP_ROWS
    filters = stored(_updated_filters(None, repeated, shards), "line-filters")
    return LineIndex(references, counts, filters, shards, min_docs, min_chars)


def _recounted(index: LineIndex, references: DataFrame, counts: DataFrame, touched: DataFrame) -> LineIndex:
    """The index with new tables; ``touched`` (key, before, after) are the counts that changed."""
    before, after = (F.col(name) >= index.min_docs for name in ("before", "after"))
    changed = touched.select("key", F.when(before & ~after, "goes").when(~before & after, "comes").alias("change"))
    stays = (index.counts.where(F.col("n_docs") >= index.min_docs)
             .join(changed.where("change IS NOT NULL"), "key", "left_anti")
             .select("key", F.lit("stays").alias("change")))
    filters = _updated_filters(index.filters, changed.where("change IS NOT NULL").unionByName(stays), index.shards)
    return replace(index, references=references, counts=counts, filters=stored(filters, "line-filters"))


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with further documents."""
    new = stored(line_references(docs, index.min_chars), "line-references")
    added = _count(new)
    counts = stored(index.counts.unionByName(added).groupBy("key").agg(
        F.sum("n_docs").alias("n_docs"), F.max("newest").alias("newest")), "line-counts")
    touched = (added.select("key", F.col("n_docs").alias("more")).join(counts, "key")
               .select("key", (F.col("n_docs") - F.col("more")).alias("before"), F.col("n_docs").alias("after")))
    return _recounted(index, index.references.unionByName(new), counts, touched)


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index as if the documents named in ``doc_ids`` (doc_id) had never been added."""
    gone = doc_ids.select("doc_id").distinct()
    touched = index.references.join(gone, "doc_id").select("key").distinct()
    references = stored(index.references.join(gone, "doc_id", "left_anti"), "line-references")
    recounted = _count(references.join(touched, "key", "left_semi"))
    counts = stored(index.counts.join(touched, "key", "left_anti").unionByName(recounted), "line-counts")
    changes = (index.counts.join(touched, "key").select("key", F.col("n_docs").alias("before"))
               .join(recounted.select("key", F.col("n_docs").alias("after")), "key", "left").fillna(0, ["after"]))
    return _recounted(index, references, counts, changes)


def _likely_repeated(index: LineIndex) -> DataFrame:
    """References whose key passes its shard's filter, in groups that a hot key cannot fill."""
    salts = 1 + index.references.count() // GROUP_ROWS
    references = index.references.select(
        "doc_id", "key", _shard(F.col("key"), index.shards).alias("shard"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"),
        F.xxhash64("key", F.lit(1)).alias("hash"))
    filters = index.filters.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))

    def probe(rows: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(held):
            return rows.iloc[:0][["doc_id", "key"]]
        hits = CuckooFilter.from_bytes(held["filter"].iloc[0]).contains(rows["hash"].to_numpy().view(np.uint64))
        return rows.loc[hits, ["doc_id", "key"]]

    return references.groupBy("shard", "salt").cogroup(filters.groupBy("shard", "salt")).applyInPandas(
        probe, "doc_id long, key binary")


def repeated_lines(index: LineIndex) -> DataFrame:
    """(doc_id, keys): the keys that each indexed document has to give up."""
    exact = index.counts.where(F.col("n_docs") >= index.min_docs)
    return (_likely_repeated(index).join(exact, "key").where(~F.col("doc_id").eqNullSafe(F.col("newest")))
            .groupBy("doc_id").agg(F.collect_set("key").alias("keys")))


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and new columns n_lines and n_dropped."""
    docs = docs.drop("n_lines", "n_dropped")
    columns = docs.columns
    holder = unused_name(docs, "_holder")
    drops = repeated_lines(index).toDF(holder, unused_name(docs, "_drop"))
    joined = docs.join(drops, F.col("doc_id").eqNullSafe(F.col(holder)), "left").drop(holder)
    at, min_chars = columns.index("text"), index.min_chars

    def clean(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                texts, lines, dropped = [], [], []
                for text, drop in zip(batch.column(at).cast(pa.binary()).to_pylist(), batch.column(len(columns)).to_pylist()):
                    text = text or b""
                    lines.append(text.count(b"\n") + 1)
                    if drop:
                        drop = set(drop)
                        kept = [line for line, key in zip(text.split(b"\n"), _line_keys(text, min_chars)) if key not in drop]
                        dropped.append(lines[-1] - len(kept))
                        text = b"\n".join(kept)
                    else:
                        dropped.append(0)
                    texts.append(text)
                arrays = list(batch.columns[:len(columns)])
                arrays[at] = pa.array(texts, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*arrays, pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
                    names=[*columns, "n_lines", "n_dropped"])

    return joined.mapInArrow(clean, with_fields(docs.schema, n_lines="long", n_dropped="long"))


def line_dedup_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines, dropped lines and a digest of the remaining text of every document."""
    docs = read(spark, sf_dir, "documents", "doc_id", "text")
    return drop_repeated_lines(docs, build_index(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
