"""Toxicity of whole texts by the parts of words that set toxic text apart.

Insults are inflected, joined and misspelt, so words are compared by their parts:
their beginnings and short runs of their letters. Parts that labelled toxic
documents hold far more often than ordinary ones do, and more often than chance
explains, are toxic; so is every word with such a part. The score of a text is
the share of toxic documents among the calibration documents with as many
different toxic words.

Null and empty texts have no words and get the score of texts without toxic
ones. Repeated rows get equal scores. Further columns are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import log
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm.common import held_out, labelled_texts, read, stored, with_fields

# Labelled documents used for fitting, at most.
FITTING_ROWS = 8_000
TOXIC_SCORE = 0.7
WORD = r"[^\W\d_]+"
# Letters in a run, and in the longest beginning of a word; the edge of a word counts as one.
RUN, LONGEST_START = 5, 9
# Toxic documents that hold a toxic part, at least, and their share of all documents that do.
LEAST_DOCUMENTS, LEAST_SHARE = 3, 0.9
# Scores tell texts with up to this many different toxic words apart.
MOST_WORDS = 8
# Words remembered by one task.
MEMORY_WORDS = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    parts: frozenset[str]
    scores: tuple[float, ...]


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD, (text or "").lower())


def word_parts(word: str) -> set[str]:
    """Runs of letters and longer beginnings of a word, its edges included."""
    edged = f" {word} "
    return {edged[at:at + RUN] for at in range(max(1, len(edged) - RUN + 1))} | {
        edged[:end] for end in range(RUN + 1, LONGEST_START + 1)}


class ToxicWords:
    """Counts the different toxic words of texts; remembers the words it has seen."""

    def __init__(self, parts: frozenset[str]):
        self.parts = parts
        self.known: dict[str, bool] = {}

    def count(self, words: set[str]) -> int:
        if len(self.known) >= MEMORY_WORDS:
            self.known.clear()
        found = 0
        for word in words:
            if (toxic := self.known.get(word)) is None:
                toxic = self.known[word] = not self.parts.isdisjoint(word_parts(word))
            found += toxic
        return found


def _part_counts(texts: DataFrame) -> DataFrame:
    """(part, toxic, ordinary): the documents of each kind that hold a part of a word."""
    def count(batches):
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                for part in set().union(*map(word_parts, set(words_of(text.as_py())))):
                    counts.setdefault(part, [0, 0])[0 if toxic else 1] += 1
                if len(counts) >= MEMORY_WORDS:
                    yield _count_batch(counts)
                    counts = {}
            yield _count_batch(counts)

    return (texts.select("text", "toxic").mapInArrow(count, "part string, toxic long, ordinary long")
            .groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def _count_batch(counts: dict[str, list[int]]) -> pa.RecordBatch:
    kinds = np.array(list(counts.values()), np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.string()), pa.array(kinds[:, 0]), pa.array(kinds[:, 1])],
        names=["part", "toxic", "ordinary"])


def toxic_parts(texts: DataFrame) -> frozenset[str]:
    """Parts of words that mark toxic texts, by the log-likelihood ratio of their document counts.

    ``texts`` is (text, toxic). Counts stay in Spark; only the parts that pass are fetched.
    """
    counts = stored(_part_counts(texts).where("toxic > 0"), "word-parts")
    toxic, total = texts.agg(F.count_if("toxic"), F.count("*")).first()
    ordinary = total - toxic
    # With this limit, less than one of all parts is expected to pass by chance.
    limit = 2 * log(max(2, counts.count()))
    a, b = F.col("toxic"), F.col("ordinary")
    share = (a + b) / total
    ratio = a * F.log(a / (share * toxic)) + F.when(b > 0, b * F.log(b / (share * ordinary))).otherwise(0)
    marks = ((a >= LEAST_DOCUMENTS) & (a * ordinary >= LEAST_SHARE * (a * ordinary + b * toxic))
             & (a >= LEAST_SHARE * (a + b)) & (2 * ratio >= limit))
    return frozenset(row.part for row in counts.where(marks).select("part").toLocalIterator())


def _copy_key(texts: DataFrame) -> DataFrame:
    """``texts`` with a column ``copy``, mostly equal for texts that are nearly the same."""
    columns = texts.columns
    at = columns.index("text")

    def key(batches):
        for batch in batches:
            keys = []
            for text in batch.column(at):
                words = words_of(text.as_py())
                runs = zip(words, words[1:], words[2:]) if len(words) > 2 else [words]
                keys.append(min(crc32(" ".join(run).encode("utf-8", "replace")) for run in runs))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.int64())], names=[*columns, "copy"])

    return texts.mapInArrow(key, with_fields(texts.schema, copy="long"))


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn toxic parts of words and scores from labelled texts (doc_id, text, label 0 or 1).

    About every fourth document only calibrates. Without documents of both
    kinds the model gives every text the share of toxic ones.
    """
    texts = stored(_copy_key(sample.select(
        "doc_id", "text", (F.col("label") == 1).alias("toxic"),
        (F.pmod(F.xxhash64("doc_id", F.lit(4)), F.lit(4)) == 0).alias("calibrates"))), "labelled-texts")
    learns = texts.where("NOT calibrates")
    # Of toxic texts that are nearly the same, mostly one teaches.
    first = learns.where("toxic").groupBy("copy").agg(F.min("doc_id").alias("doc_id"))
    teachers = learns.where("NOT toxic").unionByName(learns.join(F.broadcast(first), ["copy", "doc_id"], "left_semi")
                                                     .where("toxic").select(*learns.columns))
    kinds = teachers.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not all(kinds):
        share = texts.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
        return ToxicityModel(frozenset(), (float(share or 0.0),) * (MOST_WORDS + 1))
    parts = toxic_parts(teachers)

    def count(batches):
        counter = ToxicWords(parts)
        for batch in batches:
            found = [min(MOST_WORDS, counter.count(set(words_of(text.as_py())))) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), *batch.columns[1:]],
                                             names=["words", "toxic", "calibrates"])

    judged = (texts.select("text", "toxic", "calibrates").mapInArrow(count, "words int, toxic boolean, calibrates boolean")
              .groupBy("words", "toxic", "calibrates").count().toPandas())
    return ToxicityModel(parts, _scores(judged))


def _scores(judged: pd.DataFrame) -> tuple[float, ...]:
    """Share of toxic documents by number of toxic words; ``judged`` is (words, toxic, calibrates, count)."""
    prior = judged["count"][judged.toxic].sum() / judged["count"].sum()
    # Few calibration documents would leave the counts without a score.
    if judged["count"][judged.toxic & judged.calibrates].sum() >= 50:
        judged = judged[judged.calibrates]

    def share(chosen: pd.Series, expected: float) -> float:
        return float((judged["count"][chosen & judged.toxic].sum() + expected) / (judged["count"][chosen].sum() + 1))

    # Rare counts lean on the share among all texts with toxic words.
    worded = share(judged.words > 0, prior)
    scores = [share(judged.words == k, worded if k else prior) for k in range(MOST_WORDS + 1)]
    return tuple(np.maximum.accumulate(scores).tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``toxicity`` between 0 and 1, in place of any of that name."""
    docs = docs.drop("toxicity")
    columns = docs.columns
    at = columns.index("text")

    def score(batches):
        counter = ToxicWords(model.parts)
        for batch in batches:
            found = [counter.count(set(words_of(text.as_py()))) for text in batch.column(at)]
            scores = np.array(model.scores)[np.minimum(np.array(found, int), MOST_WORDS)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*columns, "toxicity"])

    return docs.mapInArrow(score, with_fields(docs.schema, toxicity="double"))


def fit_on_labels(docs: DataFrame, labels: DataFrame, rows: int = FITTING_ROWS) -> ToxicityModel:
    """A model of the labelled documents outside the held-out third; ``labels`` is (doc_id, toxic)."""
    known = labels.where(~held_out(F.col("doc_id"), 3, 1)).select("doc_id", F.col("toxic").alias("label"))
    return fit_toxicity(labelled_texts(docs, known, rows))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out third."""
    docs = read(spark, sf_dir, "documents", "doc_id", "text")
    model = fit_on_labels(docs, read(spark, sf_dir, "labels", "doc_id", "toxic"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"))
