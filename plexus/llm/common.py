"""Table access, shared-folder tables and vectorised word hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plexus.session import run_folder
from plexus.sources.tables import table_path

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_SPACE = b" \t\n\x0b\x0c\r"
# Text handled at once by the numpy helpers, which need about 50 bytes for each byte of it.
BLOCK_BYTES = 2 << 20


def read(spark: SparkSession, sf_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(sf_dir, name)).select(*columns)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later stages then read files that survive the loss of any executor instead
    of repeating the work behind ``df``.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not have."""
    taken = {name.lower() for name in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold of its id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def with_fields(schema: T.StructType, **added: str) -> T.StructType:
    """A new schema with further fields at its end."""
    return T.StructType([*schema.fields, *(T.StructField(name, T.DataType.fromDDL(kind)) for name, kind in added.items())])


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array):
    """Cut a string column into runs of texts of about BLOCK_BYTES: (first row, data, offsets)."""
    data, offsets = buffers(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def byte_table(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def lower_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHasher:
    """64-bit hashes of the words of many texts at once, A-Z lower-cased.

    A word is a run of bytes that are not separators. Its hash sums one random
    number per byte value and position, so equal words have equal hashes.
    """

    POSITIONS = 64

    def __init__(self, separators: bytes = ASCII_SPACE):
        self.is_word = ~byte_table(separators)
        self.lower = lower_table()
        self.table = np.random.default_rng(20).integers(0, 1 << 64, self.POSITIONS * 256, np.uint64)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(hash of every word, number of words before each text)."""
        inside = self.is_word[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begins = offsets[:-1][offsets[:-1] < offsets[1:]]
        first[begins] = inside[begins]
        starts = np.flatnonzero(first)
        if not len(starts):
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        at = np.flatnonzero(inside)
        word = np.cumsum(first[at]) - 1
        place = at - starts[word]
        codes = self.table[((place % self.POSITIONS) << 8) | self.lower[data[at]]]
        if place.max() >= self.POSITIONS:
            codes = codes * (2 * (place // self.POSITIONS) + 1).astype(np.uint64)
        hashes = mix(np.add.reduceat(codes, np.searchsorted(at, starts)))
        return hashes, np.searchsorted(starts, offsets)


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents.

    ``labels`` is (doc_id, label); rows without either take no part. Of rows
    that share a doc_id, the smallest label and text count. The sample is the
    same for the same ids, and only ids are sorted to draw it.
    """
    drawn = (labels.dropna().toDF("_id", "_label").groupBy("_id").agg(F.min("_label").alias("_label"))
             .orderBy(F.xxhash64("_id"), "_id").limit(rows))
    return (docs.join(F.broadcast(drawn), F.col("doc_id") == F.col("_id")).groupBy("doc_id")
            .agg(F.min(F.coalesce("text", F.lit(""))).alias("text"), F.first("_label").alias("label")))


def fitting_sample(docs: DataFrame, labels: DataFrame, rows: int):
    """``labelled_texts`` as a pandas frame (doc_id, text, label) in the order of doc_id."""
    return labelled_texts(docs, labels, rows).toPandas().sort_values("doc_id", ignore_index=True)


def sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values[start:end]`` for each pair; ranges do not overlap, and empty ones give 0."""
    out = np.zeros((len(starts), *values.shape[1:]), values.dtype if values.dtype.kind == "f" else np.int64)
    full = np.flatnonzero(ends > starts)
    if len(full):
        # The last range may end with the array, where reduceat takes no further index.
        edges = np.stack([starts[full], ends[full]], 1).ravel()
        edges = edges[:-1] if edges[-1] == len(values) else edges
        out[full] = np.add.reduceat(values, edges, axis=0, dtype=out.dtype)[::2]
    return out
