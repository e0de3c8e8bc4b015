"""Token ids of documents in compressed shard files that can be searched in place.

Documents are sorted by doc_id and cut into shards; each shard holds the ids of
its documents one after the other, an end id after each. A shard file stores
them as a wavelet matrix: one plane of bits for each binary digit of an id,
highest digit first, where each plane is ordered by the digits before it. The
planes lie in small compressed blocks with the number of ones before each, so a
reader finds single ids, counts an id in any range and lists its places by
loading a few blocks, without unpacking the file.

Null texts count as empty. Documents without a doc_id are stored under the
smallest long. Rows that share a doc_id are separate documents, in the order of
a hash of their texts. Further columns are ignored.
"""

from __future__ import annotations

import io
import os
import struct
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plexus.llm.bpe import SPLIT_PATTERN
from plexus.llm.common import read, stored
from plexus.session import run_folder

END_ID = 0
# Ids of one shard, about; a longer document gets a shard of its own.
SHARD_IDS = 1 << 24
BLOCK_BYTES = 1 << 13
BLOCK_BITS = 8 * BLOCK_BYTES
# Blocks that a reader keeps unpacked.
KEPT_BLOCKS = 256
MAGIC = b"WVLTMTX1"
# Different words whose ids an encoder remembers.
MEMORY_WORDS = 1_000_000
NO_DOCUMENT = -(1 << 63)


def read_tokenizer(folder: str | None = None) -> str:
    """The definition of the byte-level tokenizer in ``folder``, by default TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


class _Places(dict):
    """Numbers words in the order in which they are first looked up."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        self.new.append(word)
        return place


class TextEncoder:
    """Ids of whole texts; each different pre-token is encoded once and remembered."""

    def __init__(self, definition: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.split = regex.compile(SPLIT_PATTERN).findall
        self._forget()

    def _forget(self):
        self.places, self.ids, self.ends = _Places(), array("I"), array("q", [0])

    def __call__(self, text: str) -> np.ndarray:
        if len(self.places) > MEMORY_WORDS:
            self._forget()
        words = self.split(text)
        if not words:
            return np.zeros(0, np.uint32)
        places = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        if self.places.new:
            for found in self.tokenizer.encode_batch_fast(self.places.new, add_special_tokens=False):
                self.ids.extend(found.ids)
                self.ends.append(len(self.ids))
            self.places.new.clear()
        ids, ends = np.frombuffer(self.ids, np.uint32), np.frombuffer(self.ends, np.int64)
        starts, sizes = ends[places], ends[places + 1] - ends[places]
        done = np.cumsum(sizes) - sizes
        return ids[np.repeat(starts - done, sizes) + np.arange(sizes.sum())]


def pack_shard(doc_ids: list[int], documents: list[np.ndarray]) -> bytes:
    """A shard file of the ids of the documents."""
    import zstandard

    ids = np.concatenate(documents).astype(np.uint32)
    planes, blocks = max(1, int(ids.max()).bit_length()), -(-len(ids) // BLOCK_BITS)
    compress = zstandard.ZstdCompressor(level=1).compress
    ones, data = np.zeros((planes, blocks + 1), np.int64), []
    for plane in range(planes):
        digit = (ids >> np.uint32(planes - 1 - plane) & np.uint32(1)).astype(bool)
        for block in range(blocks):
            part = digit[block * BLOCK_BITS:(block + 1) * BLOCK_BITS]
            ones[plane, block + 1] = ones[plane, block] + np.count_nonzero(part)
            data.append(compress(np.packbits(part).tobytes()))
        ids = np.concatenate([ids[~digit], ids[digit]])
    tables = compress(b"".join(np.asarray(table, np.int64).tobytes() for table in (
        doc_ids, np.cumsum([len(document) for document in documents]), ones, np.cumsum([0, *map(len, data)]))))
    head = struct.pack("<5q", len(doc_ids), len(ids), planes, blocks, len(tables))
    return b"".join([MAGIC, head, tables, *data])


class TokenShard:
    """A shard file open for reading; positions count the ids of all its documents from 0."""

    def __init__(self, file):
        import zstandard

        self.file, self.kept = file, {}
        self.decompress = zstandard.ZstdDecompressor().decompress
        head = file.read(len(MAGIC) + 40)
        if head[:len(MAGIC)] != MAGIC:
            raise ValueError("not a token shard")
        documents, self.size, self.planes, self.blocks, length = struct.unpack("<5q", head[len(MAGIC):])
        tables = np.frombuffer(self.decompress(file.read(length)), np.int64)
        self.doc_ids, self.ends, ones, self.offsets = np.split(
            tables, np.cumsum([documents, documents, self.planes * (self.blocks + 1)]))
        self.ones = ones.reshape(self.planes, self.blocks + 1)
        self.zeros = self.size - self.ones[:, -1]
        self.begin = len(head) + length

    def _digits(self, plane: int, block: int) -> np.ndarray:
        """The bits of one block."""
        number = plane * self.blocks + block
        if number not in self.kept:
            if len(self.kept) >= KEPT_BLOCKS:
                self.kept.clear()
            self.file.seek(self.begin + int(self.offsets[number]))
            packed = self.decompress(self.file.read(int(self.offsets[number + 1] - self.offsets[number])))
            size = min(BLOCK_BITS, self.size - block * BLOCK_BITS)
            self.kept[number] = np.unpackbits(np.frombuffer(packed, np.uint8), count=size).astype(bool)
        return self.kept[number]

    def _rank(self, plane: int, position: int) -> int:
        """Ones before a position."""
        block, rest = divmod(position, BLOCK_BITS)
        return int(self.ones[plane, block]) + (int(np.count_nonzero(self._digits(plane, block)[:rest])) if rest else 0)

    def _select(self, plane: int, digit: int, numbers: np.ndarray) -> np.ndarray:
        """Where the zeros or ones with these numbers lie; ``numbers`` ascend from 0."""
        before = self.ones[plane] if digit else np.minimum(np.arange(self.blocks + 1) * BLOCK_BITS, self.size) - self.ones[plane]
        block = np.searchsorted(before, numbers, "right") - 1
        return np.concatenate([np.zeros(0, np.int64), *(
            own * BLOCK_BITS + np.flatnonzero(self._digits(plane, own) == digit)[numbers[block == own] - before[own]]
            for own in np.unique(block))])

    def __getitem__(self, position: int) -> int:
        """The id at a position."""
        if not 0 <= position < self.size:
            raise IndexError(position)
        found = 0
        for plane in range(self.planes):
            digit = int(self._digits(plane, position // BLOCK_BITS)[position % BLOCK_BITS])
            ones = self._rank(plane, position)
            position = int(self.zeros[plane]) + ones if digit else position - ones
            found = found << 1 | digit
        return found

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id between two positions lie behind the last plane."""
        if token >> self.planes:
            return 0, 0
        for plane in range(self.planes):
            one = token >> (self.planes - 1 - plane) & 1
            start, end = ((int(self.zeros[plane]) + self._rank(plane, at) if one else at - self._rank(plane, at))
                          for at in (start, end))
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of an id from ``start`` to before ``end``."""
        first, last = self._range(token, start, self.size if end is None else end)
        return last - first

    def positions(self, token: int) -> np.ndarray:
        """Every position of an id, ascending."""
        found = np.arange(*self._range(token, 0, self.size))
        for plane in reversed(range(self.planes)):
            digit = token >> (self.planes - 1 - plane) & 1
            found = self._select(plane, digit, found - int(self.zeros[plane]) if digit else found)
        return found

    def ids(self) -> np.ndarray:
        """All ids, by merging the planes from the last to the first."""
        values = np.zeros(self.size, np.uint32)
        for plane in reversed(range(self.planes)):
            digit = np.concatenate([self._digits(plane, block) for block in range(self.blocks)])
            merged = np.empty_like(values)
            merged[~digit] = values[:self.zeros[plane]]
            merged[digit] = values[self.zeros[plane]:] | np.uint32(1 << (self.planes - 1 - plane))
            values = merged
        return values


def write_shards(docs: DataFrame, definition: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into shard files: (file, part, number, documents, ids) of each file.

    Files lie below the shared checkpoint folder and are ordered by part and
    number. A task that runs again writes files of other names, and only those
    of the run that counted are listed.
    """
    folder = run_folder(docs.sparkSession, "token-shards")

    def write(batches):
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        encode, task = TextEncoder(definition), TaskContext.get()
        number, doc_ids, documents = 0, [], []

        def flush():
            name = f"{task.partitionId():06d}-{number:04d}-{task.taskAttemptId()}.ids"
            with store.open_output_stream(f"{root}/{name}") as file:
                file.write(pack_shard(doc_ids, documents))
            return pa.RecordBatch.from_pylist([{
                "file": f"{folder}/{name}", "part": task.partitionId(), "number": number,
                "documents": len(doc_ids), "ids": sum(map(len, documents))}], listed)

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id))
                if documents and held + len(ids) > SHARD_IDS:
                    yield flush()
                    number, held, doc_ids, documents = number + 1, 0, [], []
                doc_ids.append(NO_DOCUMENT if doc_id.as_py() is None else doc_id.as_py())
                documents.append(ids)
                held += len(ids)
        if documents:
            yield flush()

    listed = pa.schema([("file", pa.string()), ("part", pa.int32()), ("number", pa.int32()),
                        ("documents", pa.int64()), ("ids", pa.int64())])
    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        write, "file string, part int, number int, documents long, ids long"), "token-shard-list")


def open_shard(file: str) -> TokenShard:
    """A shard file by its path; blocks are read from the store as they are needed."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(file)
    return TokenShard(store.open_input_file(path))


def read_shards(shards: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document in the files that ``write_shards`` lists.

    ``start`` counts the ids of all documents before it; ``ids`` are unsigned
    32-bit integers, lowest byte first.
    """
    def unpack(batches):
        from pyarrow import fs

        for batch in batches:
            for file, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, path = fs.FileSystem.from_uri(file)
                with store.open_input_stream(path) as stream:
                    shard = TokenShard(io.BytesIO(stream.read()))
                data, ends = shard.ids().astype("<u4", copy=False), shard.ends
                starts = np.concatenate([[0], ends[:-1]])
                for row in range(0, len(ends), 1000):
                    parts = [data[start:end].tobytes() for start, end in zip(starts[row:row + 1000], ends[row:row + 1000])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shard.doc_ids[row:row + 1000]), pa.array(first + starts[row:row + 1000]),
                         pa.array(parts, pa.binary())], names=["doc_id", "start", "ids"])

    # One row for each file: few enough to add up in order.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    parts = max(1, shards.count())
    return placed.repartition(parts, "file").mapInArrow(unpack, "doc_id long, start long, ids binary")


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, number and checksum of every document's ids, as they read back from shard files."""
    shards = write_shards(read(spark, sf_dir, "documents", "doc_id", "text"), read_tokenizer())
    return read_shards(shards).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
