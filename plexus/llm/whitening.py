"""Whitening of embeddings by principal components.

Spark adds up the covariance of all vectors; its components come from spectral
divide and conquer. The polar factor of the covariance less a shift has the
eigenvalues 1 and -1, so it gives projectors on the components above and below
the shift; each side is a smaller problem of the same kind. Polar factors are
found by dynamically weighted Halley steps, which need only QR decompositions.
The components are then broadcast and applied to every vector.

Entries become integers, so sums over any number of vectors are exact. Null
vectors and vectors with null or non-finite entries take no part, nor do
vectors of another length than most have (the longest, in a tie). Rows that
share an id are separate vectors. Components without spread can't be scaled and
are left out. Further columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm.common import read, stored

COMPONENTS = 8
SCALE, OFFSET = 1_024, 100_000
EPSILON = np.finfo(float).eps
# Spread below this share of the largest is rounding error.
LEAST_SPREAD = 1e-12


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric regular matrix, by weighted Halley steps with QR."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    # A lower bound of the smallest singular value sets the weights of the steps.
    low = min(1.0, max(1 / (np.linalg.norm(np.linalg.inv(x))), EPSILON))
    for _ in range(30):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        a = np.sqrt(1 + d) + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d)))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        following = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        following = (following + following.T) / 2
        change, x = np.linalg.norm(following - x), following
        low = min(1.0, low * (a + b * square) / (1 + c * square))
        if change <= 10 * size * EPSILON or (abs(1 - low) < 10 * EPSILON and change < EPSILON ** (1 / 3)):
            break
    return x


def _split(matrix: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns span the upper components, and their number."""
    size, spread = len(matrix), np.linalg.norm(matrix - np.trace(matrix) / len(matrix) * np.eye(len(matrix)))
    rng = np.random.default_rng(size)
    middle = np.trace(matrix) / size
    for share in (0, 0.01, -0.01, 0.03, -0.03, 0.1, -0.1, 0.3, -0.3):
        try:
            factor = polar_factor(matrix - (middle + share * spread) * np.eye(size))
        except np.linalg.LinAlgError:
            continue  # the shift is an eigenvalue
        upper = (factor + np.eye(size)) / 2
        count = round(np.trace(upper))
        if not 0 < count < size or abs(np.trace(upper) - count) > 1e-6:
            continue
        # Two passes make the basis of the projector's range accurate.
        basis, _ = np.linalg.qr(upper @ rng.standard_normal((size, count)))
        basis, _ = np.linalg.qr(np.hstack([upper @ basis, rng.standard_normal((size, size - count))]))
        rest = basis[:, count:]
        basis[:, count:] = np.linalg.qr(rest - upper @ rest)[0]
        if np.linalg.norm(basis[:, count:].T @ matrix @ basis[:, :count]) <= 1e-10 * np.linalg.norm(matrix):
            return basis, count
    return None


def principal_components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0)
    values, vectors = [], []
    waiting = [np.eye(size)] if size else []
    while waiting:
        basis = waiting.pop()
        own = basis.T @ matrix @ basis
        own = (own + own.T) / 2
        aside = np.abs(own - np.diag(np.diag(own))).max()
        equal = np.ptp(np.diag(own)) <= 4 * size * EPSILON * scale and aside <= 4 * size * EPSILON * scale
        found = None if len(own) == 1 or equal else _split(own)
        if found is None:
            # One component, or several of one eigenvalue, whose basis may be any.
            if len(own) > 1 and not equal:
                raise ArithmeticError("the components of a covariance matrix could not be separated")
            values.extend(np.diag(own))
            vectors.extend(basis.T)
            continue
        parts, count = found
        waiting += [basis @ parts[:, count:], basis @ parts[:, :count]]
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], np.array(vectors).reshape(size, size)[order].T


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """(id, x): the usable rows of ``embeddings`` (id, vector) as vectors of integers."""
    usable = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = embeddings.where(usable & (F.size("vector") > 0)).select("id", F.transform(
        "vector", lambda c: F.floor(c.cast("double") * SCALE).cast("long") + OFFSET).alias("x"))
    return whole


def _products(vectors: DataFrame, column: str, centre: np.ndarray, transform: np.ndarray | None = None) -> np.ndarray:
    """Sum over all rows of the outer product of the centred (and transformed) vector with itself."""
    def add(batches):
        total = np.zeros((size, size))
        for batch in batches:
            rows = _matrix(batch.column(0)) - centre
            rows = rows if transform is None else rows @ transform
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(size)), pa.array(list(total), pa.list_(pa.float64()))], names=["row", "sums"])

    size = len(centre) if transform is None else transform.shape[1]
    parts = vectors.select(column).mapInArrow(add, "row long, sums array<double>")
    rows = parts.groupBy("row").agg(*(F.sum(F.get("sums", F.lit(k))).alias(f"s{k}") for k in range(size))).collect()
    return np.array([row[1:] for row in sorted(rows)])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every usable row of ``embeddings`` (id, vector) with its whitened components.

    Returns (id, n, deviation, whitened, explained, identity_error): the number
    of vectors, the exact squared distance of n times the vector from the sum of
    all, the components and their shares of all spread, largest first, and the
    largest error of the whitened vectors' covariance. A deviation too large for
    a long stops the job.
    """
    vectors = integer_vectors(embeddings)
    lengths = vectors.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    result = "id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if lengths is None:
        return embeddings.sparkSession.createDataFrame([], result)
    size, n = lengths
    vectors = stored(vectors.where(F.size("x") == size), "integer-vectors")
    sums = list(vectors.agg(*(F.sum(F.get("x", F.lit(k))) for k in range(size))).first())
    mean = np.array([float(total // n) + total % n / n for total in sums])
    covariance = _products(vectors, "x", mean) / n
    spread, axes = principal_components(covariance)
    kept = np.flatnonzero(spread[:components] > LEAST_SPREAD * max(spread[0], 1e-300))
    scaled = axes[:, kept] / np.sqrt(spread[kept])
    error = float(np.abs(_products(vectors, "x", mean, scaled) / n - np.eye(len(kept))).max()) if len(kept) else 0.0

    def project(batches):
        for batch in batches:
            rows = (_matrix(batch.column(1)) - mean) @ scaled
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(rows), pa.list_(pa.float64()))],
                                             names=["id", "x", "whitened"])

    apart = F.zip_with("x", F.array(*map(F.lit, sums)), lambda x, total: x * n - total)
    explained = F.array(*(F.lit(float(share)) for share in spread[kept] / np.trace(covariance))).cast("array<double>")
    return vectors.mapInArrow(project, "id long, x array<long>, whitened array<double>").select(
        "id", F.lit(n).cast("long").alias("n"),
        F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: total + d * d).alias("deviation"),
        "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row for each embedding and each of its first components."""
    embeddings = read(spark, sf_dir, "embeddings", "vec_id", "embedding").toDF("id", "vector").withColumn(
        "id", F.col("id").cast("long"))
    parts = whiten(embeddings).withColumn("part", F.explode(F.transform(
        F.arrays_zip("whitened", "explained"), lambda part, k: F.struct((k + 1).alias("component"), part.alias("of")))))
    return parts.select(F.col("id").alias("vec_id"), "part.component", "n", "deviation",
                        F.col("part.of.whitened").alias("whitened"), F.col("part.of.explained").alias("explained"),
                        "identity_error")
