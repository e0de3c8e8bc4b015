"""Byte-level BPE encoding of whole texts, in overlapping chunks where they are long.

Short texts are encoded where they are read. A long text is cut into chunks
that overlap; the chunks are split into pre-tokens in parallel, and wherever
two neighbours find the same pre-token boundary in their overlap, the text can
be cut without changing a token. The pieces are then encoded in parallel and
joined in order. Two neighbours that share no boundary (one pre-token longer
than the overlap) are not cut, nor is what follows them.

Null texts count as empty and give no tokens. Repeated rows give repeated
results, and further columns of the input are ignored.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm.common import read

# How the published rank files expect a text to be split before merging. The runs
# are possessive, which splits alike but never backtracks.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
RANK_FILE = "byte_bpe_50k.tiktoken"
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 2_048
# Texts whose ids are handed to Spark at once.
ROWS_AT_ONCE = 500


def read_ranks(folder: str | None = None, file_name: str = RANK_FILE) -> bytes:
    """The rank file's content; the folder defaults to the TOKENIZER_DIR variable."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), "rb") as file:
        return file.read()


def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def _with_ids(texts: DataFrame, ranks: bytes) -> DataFrame:
    """Replace the last column, a text, by the array of its token ids."""
    kept = texts.columns[:-1]

    def encode(batches):
        encoding = _encoding(ranks)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                ids = [np.array(encoding.encode_ordinary(text or ""), np.int32)
                       for text in batch.column(len(kept)).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                values = np.concatenate([np.zeros(0, np.int32), *ids])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.ListArray.from_arrays(ends, pa.array(values))],
                    names=[*kept, "ids"])

    schema = ", ".join(f"`{name}` {texts.schema[name].dataType.simpleString()}" for name in kept)
    return texts.mapInArrow(encode, f"{schema}, ids array<int>")


def _boundaries(chunks: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Pre-token boundaries in the overlaps of every chunk, as positions in the whole text.

    A boundary counts only after a character that is not white space: what
    precedes it is then split alike whether or not the text goes on.
    """
    def split(frames):
        import regex

        pattern = regex.compile(SPLIT_PATTERN)
        for frame in frames:
            heads, tails = [], []
            for number, text in zip(frame["chunk"], frame["text"]):
                ends = [m.end() for m in pattern.finditer(text) if not text[m.end() - 1].isspace()]
                base = number * chunk
                # The last pre-token may go on beyond the chunk.
                ends = [base + end for end in ends if end < len(text)]
                heads.append([end for end in ends if end < base + overlap])
                tails.append([end for end in ends if end >= base + chunk])
            yield pd.DataFrame({"doc_id": frame["doc_id"], "text_key": frame["text_key"],
                                "chunk": frame["chunk"], "head": heads, "tail": tails})

    return chunks.mapInPandas(
        split, "doc_id long, text_key string, chunk int, head array<long>, tail array<long>")


def _cuts(boundaries: DataFrame) -> DataFrame:
    """Where each long text can be cut, up to the first neighbours without a shared boundary."""
    def stitch(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("chunk")
        cuts = [0]
        for tail, head in zip(frame["tail"][:-1], frame["head"][1:]):
            shared = np.intersect1d(tail, head)
            if not len(shared):
                break
            cuts.append(int(shared[0]))
        return pd.DataFrame({"doc_id": frame["doc_id"][:1], "text_key": frame["text_key"][:1],
                             "cuts": [cuts]})

    return boundaries.groupBy("doc_id", "text_key").applyInPandas(
        stitch, "doc_id long, text_key string, cuts array<long>")


def encode_texts(docs: DataFrame, ranks: bytes, chunk: int = CHUNK_CHARS,
                 overlap: int = OVERLAP_CHARS) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text)."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    is_long = F.length("text") > chunk
    short = _with_ids(docs.where(~F.coalesce(is_long, F.lit(False))), ranks)

    long = (docs.where(is_long).groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
            .withColumn("text_key", F.sha2("text", 256)))
    chunks = long.select(
        "doc_id", "text_key",
        F.posexplode(F.transform(
            F.sequence(F.lit(0), F.ceil(F.length("text") / chunk) - 1),
            lambda k: F.substring("text", k * chunk + 1, F.lit(chunk + overlap)))).alias("chunk", "text"))
    cuts = _cuts(_boundaries(chunks.repartition("text_key", "chunk"), chunk, overlap))
    pieces = long.join(
        cuts.withColumnsRenamed({"doc_id": "id", "text_key": "key"}),
        F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))).select(
        "doc_id", "text_key", "copies",
        F.posexplode(F.transform("cuts", lambda cut, k: F.substring(
            "text", (cut + 1).cast("int"),
            (F.coalesce(F.get("cuts", k + 1), F.length("text").cast("long")) - cut).cast("int")))).alias("piece", "text"))
    encoded = _with_ids(pieces.repartition("text_key", "piece"), ranks)
    joined = encoded.groupBy("doc_id", "text_key", "copies").agg(
        F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("pieces"))
    return short.unionByName(joined.select(
        "doc_id", F.flatten("pieces.ids").alias("ids"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy"))


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids) with the bytes that the ids stand for, as column ``decoded``."""
    def decode(batches):
        table = {int(rank): base64.b64decode(token)
                 for token, rank in map(bytes.split, ranks.splitlines())}
        tokens = [table.get(rank, b"") for rank in range(max(table) + 1)]
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                decoded = [b"".join(map(tokens.__getitem__, row.values.to_numpy().tolist()))
                           for row in batch.column(1)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                                 names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, "doc_id long, ids array<int>, decoded binary")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count, and digests of the ids and of the decoded bytes, of every document."""
    ranks = read_ranks()
    decoded = decode_ids(encode_texts(read(spark, sf_dir, "documents", "doc_id", "text"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
