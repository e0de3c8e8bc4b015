"""Quality of whole texts, learned from trusted positives and unlabelled text.

A small network on statistics of a text (kinds of characters, repeated and
distinct words, line and word lengths) minimises the non-negative unbiased
risk: trusted good texts stand for the good class, unlabelled texts for the
mixture, and the share of good texts in that mixture (the class prior) is
estimated from the labels. Its output is then calibrated on labelled texts.

Null and empty texts have all statistics 0 and are scored like any other.
Repeated rows get equal scores. Further columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm.common import (
    WordHasher, blocks, byte_table, fitting_sample, held_out, read, sums, with_fields)

# Labelled and unlabelled documents used for fitting, at most.
FITTING_ROWS = 8_000
GOOD_SCORE = 0.5
HIDDEN_UNITS = 16
STEPS = 1_500
BATCH_ROWS = 512
LEARNING_RATE = 0.01

# Kinds of bytes whose share of a text is a statistic.
BYTE_KINDS = {
    "letters": bytes([*range(65, 91), *range(97, 123), *range(128, 256)]),
    "capitals": bytes(range(65, 91)),
    "beyond_ascii": bytes(range(128, 256)),
    "digits": b"0123456789",
    "spaces": b" \t",
    "lines": b"\n",
    "sentence_marks": b".,;:!?",
    "table_marks": b"|\\/_<>{}[]=~^",
    "symbols": b"#$%&*@+",
}


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    slope: float
    shift: float


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics for each text."""
    hasher, kinds = WordHasher(), [byte_table(members) for members in BYTE_KINDS.values()]
    parts = [np.zeros((0, len(kinds) + 5))]
    for _, data, offsets in blocks(column):
        size = np.maximum(np.diff(offsets), 1)
        shares = [sums(kind[data], offsets[:-1], offsets[1:]) / size for kind in kinds]
        words, ends = hasher(data, offsets)
        count = np.maximum(np.diff(ends), 1)
        same = np.zeros(len(words), bool)
        same[1:] = words[1:] == words[:-1]
        text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        order = np.lexsort((words, text))
        new = np.ones(len(words), bool)
        new[1:] = (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])
        parts.append(np.stack([
            *shares, sums(same, ends[:-1], ends[1:]) / count, sums(new, ends[:-1], ends[1:]) / count,
            np.log1p(np.diff(ends)), np.log1p(size / count), np.log1p(shares[5] * size)], 1))
    return np.concatenate(parts)


def _forward(layers, rows):
    inner = np.tanh(rows @ layers[0] + layers[1])
    return inner, inner @ layers[2] + layers[3][0]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _train(good: np.ndarray, mixed: np.ndarray, prior: float, rng) -> tuple[np.ndarray, ...]:
    """Minimise the non-negative risk with the sigmoid loss by Adam steps."""
    width = good.shape[1]
    layers = [rng.normal(0, width ** -0.5, (width, HIDDEN_UNITS)), np.zeros(HIDDEN_UNITS),
              rng.normal(0, 0.1, HIDDEN_UNITS), np.zeros(1)]
    first, second = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    for step in range(1, STEPS + 1):
        p, u = good[rng.integers(0, len(good), BATCH_ROWS)], mixed[rng.integers(0, len(mixed), BATCH_ROWS)]
        inner, out = _forward(layers, rows := np.concatenate([p, u]))
        as_bad = _sigmoid(out)  # the loss of calling a text bad is the sigmoid of its output
        slope = as_bad * (1 - as_bad) / BATCH_ROWS
        is_good = np.arange(len(rows)) < BATCH_ROWS
        if as_bad[~is_good].mean() - prior * as_bad[is_good].mean() >= 0:
            error = np.where(is_good, -2 * prior * slope, slope)
        else:  # the risk of the bad class fell below zero, which is overfitting: undo that part
            error = np.where(is_good, prior * slope, -slope)
        back = np.outer(error, layers[2]) * (1 - inner ** 2)
        for i, gradient in enumerate([rows.T @ back, back.sum(0), inner.T @ error, error.sum(keepdims=True)]):
            first[i] = 0.9 * first[i] + 0.1 * gradient
            second[i] = 0.999 * second[i] + 0.001 * gradient ** 2
            layers[i] -= LEARNING_RATE * (first[i] / (1 - 0.9 ** step)) / (
                np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return tuple(layers)


def fit_quality(labelled: pd.DataFrame, unlabelled: pd.Series, seed: int = 8) -> QualityModel:
    """Learn from labelled texts (text, label 0 or 1) and unlabelled ones.

    Without labelled texts of both kinds the model gives every text their share of good ones.
    """
    known = text_statistics(pa.array(labelled["text"], pa.string()))
    mixed = text_statistics(pa.array(unlabelled, pa.string()))
    good = labelled["label"].to_numpy(int) == 1
    prior = float(good.mean()) if len(good) else 0.5
    every = np.concatenate([known, mixed])
    if not 0 < prior < 1 or not len(mixed):
        width = known.shape[1]
        return QualityModel(np.zeros(width), np.ones(width), (np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(1)),
                            1.0, float(np.log(max(prior, 1e-3) / max(1 - prior, 1e-3))))
    mean, spread = every.mean(0), every.std(0) + 1e-6
    known, mixed = np.clip((known - mean) / spread, -5, 5), np.clip((mixed - mean) / spread, -5, 5)
    layers = _train(known[good], mixed, prior, np.random.default_rng(seed))
    out = _forward(layers, known)[1]
    # A logistic regression on the output, whose penalty keeps it finite where the classes part cleanly.
    center, width = out.mean(), out.std() + 1e-6
    unit, slope, shift = (out - center) / width, 0.0, float(np.log(prior / (1 - prior)))
    for _ in range(500):
        error = _sigmoid(slope * unit + shift) - good
        slope -= 2.0 * ((error * unit).mean() + 1e-3 * slope)
        shift -= 2.0 * error.mean()
    slope, shift = slope / width, shift - slope * center / width
    return QualityModel(mean, spread, layers, float(slope), float(shift))


def predict_quality(column: pa.Array, model: QualityModel) -> np.ndarray:
    rows = np.clip((text_statistics(column) - model.mean) / model.spread, -5, 5)
    return _sigmoid(model.slope * _forward(model.layers, rows)[1] + model.shift)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``quality`` between 0 and 1, in place of any of that name."""
    docs = docs.drop("quality")
    columns = docs.columns
    at = columns.index("text")

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(predict_quality(batch.column(at), model), pa.float64())],
                names=[*columns, "quality"])

    return docs.mapInArrow(score, with_fields(docs.schema, quality="double"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out third."""
    docs = read(spark, sf_dir, "documents", "doc_id", "text")
    known = (read(spark, sf_dir, "labels", "doc_id", F.col("quality").alias("label"))
             .where(~held_out(F.col("doc_id"), 3, 1)))
    web = docs.select(F.xxhash64("doc_id", F.lit("web")).alias("doc_id"), "text")
    drawn = web.select("doc_id", F.lit(0).alias("label"))
    model = fit_quality(fitting_sample(docs, known, FITTING_ROWS), fitting_sample(web, drawn, FITTING_ROWS)["text"])
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= GOOD_SCORE).cast("int").alias("predicted"))
