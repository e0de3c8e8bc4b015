"""Language of whole texts from averaged hashed subword embeddings.

A text is the average of the embeddings of its subwords: runs of three and of
five bytes, A-Z lower-cased and hashed into a fixed number of buckets. A linear
softmax turns it into languages. Embeddings and softmax are learned together by
stochastic gradient descent; a part of the sample calibrates the scores and the
score below which a prediction is rejected.

Texts that are null or have no letter get ``und`` with score 0. Repeated rows
get equal predictions. Further columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm.common import blocks, fitting_sample, held_out, lower_table, read, sums, with_fields

UNDETERMINED = "und"
# Labelled documents used for fitting, at most.
FITTING_ROWS = 5_000
SUBWORD_BYTES = (3, 5)
BUCKETS = 1 << 16
DIMENSIONS = 16
EPOCHS = 4
LEARNING_RATE = 0.5
# Accepted predictions are right this often on the calibration documents.
ACCEPTED_PRECISION = 0.99


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their logits for every bucket, their biases, and the calibration."""

    languages: tuple[str, ...]
    logits: np.ndarray
    bias: np.ndarray
    sharpness: float
    accepted_score: float


def _subwords(data: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the subword that starts at each byte, but for the last ``size - 1``."""
    count = max(0, len(data) - size + 1)
    code = np.full(count, size, np.uint32)
    for k in range(size):
        code = code * np.uint32(0x01000193) ^ data[k:k + count]
    return ((code * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int32) & (BUCKETS - 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(-1, keepdims=True))
    return raised / raised.sum(-1, keepdims=True)


def mean_logits(column: pa.Array, table: np.ndarray) -> np.ndarray:
    """The average of the table's rows over all subwords of each text."""
    lower, parts = lower_table(), []
    for _, data, offsets in blocks(column):
        data = lower[data]
        total, count = np.zeros((len(offsets) - 1, table.shape[1])), np.zeros(len(offsets) - 1)
        for size in SUBWORD_BYTES:
            starts, ends = offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - size + 1)
            total += sums(table[_subwords(data, size)], starts, ends)
            count += ends - starts
        parts.append(total / np.maximum(count, 1)[:, None])
    return np.concatenate(parts) if parts else np.zeros((0, table.shape[1]))


def fit_languages(sample: pd.DataFrame, seed: int = 5) -> LanguageModel:
    """Learn from texts and languages (text, label). Every fifth text only calibrates."""
    names = tuple(sorted(set(sample["label"])))
    target = sample["label"].map({name: i for i, name in enumerate(names)}).to_numpy(int)
    lower = lower_table()
    counts = []
    for text in sample["text"]:
        data = lower[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
        counts.append(np.unique(np.concatenate([_subwords(data, size) for size in SUBWORD_BYTES]), return_counts=True))
    learns = [i for i, (at, _) in enumerate(counts) if i % 5 and len(at)]

    rng = np.random.default_rng(seed)
    embeddings = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    weights, bias = np.zeros((DIMENSIONS, max(1, len(names))), np.float32), np.zeros(max(1, len(names)), np.float32)
    for epoch in range(EPOCHS):
        rate = np.float32(LEARNING_RATE * (1 - epoch / EPOCHS))
        for i in rng.permutation(learns):
            at, times = counts[i]
            share = (times / times.sum()).astype(np.float32)
            mean = share @ embeddings[at]
            error = _softmax(mean @ weights + bias)
            error[target[i]] -= 1
            # Each subword moves by its share; the factor keeps long texts from standing still.
            embeddings[at] -= (rate * 20) * share[:, None] * (weights @ error)
            weights -= rate * np.outer(mean, error)
            bias -= rate * 0.1 * error
    logits = (embeddings @ weights).astype(np.float32)

    sharpness, accepted = 1.0, 0.0
    if len(check := np.arange(0, len(target), 5)):
        raw = mean_logits(pa.array(sample["text"].iloc[check], pa.string()), logits) + bias
        loss = {s: -np.log(np.maximum(_softmax(s * raw)[np.arange(len(check)), target[check]], 1e-9)).mean()
                for s in np.geomspace(0.25, 16, 25)}
        sharpness = float(min(loss, key=loss.get))
        scores = _softmax(sharpness * raw)
        order = np.argsort(-scores.max(1))
        right = np.cumsum(scores.argmax(1)[order] == target[check][order]) / np.arange(1, len(check) + 1)
        good = np.flatnonzero(right >= ACCEPTED_PRECISION)
        accepted = float(scores.max(1)[order[good[-1]]]) if len(good) else 1.0
    return LanguageModel(names or (UNDETERMINED,), logits, bias, sharpness, accepted)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with new columns lang_pred, lang_score and lang_accepted."""
    docs = docs.drop("lang_pred", "lang_score", "lang_accepted")
    columns = docs.columns
    at = columns.index("text")

    def identify(batches):
        names = np.array([*model.languages, UNDETERMINED])
        for batch in batches:
            scores = _softmax(model.sharpness * (mean_logits(batch.column(at), model.logits) + model.bias))
            known = np.array([any(map(str.isalpha, text.as_py() or "")) for text in batch.column(at)], bool)
            best = np.where(known, scores.argmax(1), len(names) - 1)
            score = np.where(known, scores.max(1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best], pa.string()), pa.array(score, pa.float64()),
                 pa.array(known & (score >= model.accepted_score))],
                names=[*columns, "lang_pred", "lang_score", "lang_accepted"])

    return docs.mapInArrow(identify, with_fields(
        docs.schema, lang_pred="string", lang_score="double", lang_accepted="boolean"))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out quarter."""
    docs = read(spark, sf_dir, "documents", "doc_id", "text")
    known = (read(spark, sf_dir, "documents", "doc_id", F.col("lang").alias("label"))
             .where(~held_out(F.col("doc_id"), 4, 2)))
    model = fit_languages(fitting_sample(docs.dropna(), known, FITTING_ROWS))
    return identify_languages(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred",
        F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted"))
