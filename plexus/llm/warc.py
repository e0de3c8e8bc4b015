"""Web archives whose records are compressed one by one with a shared dictionary.

Each task writes its pages to archives of WARC records. A Zstandard dictionary
is trained on the first records of an archive and stored in a skippable frame
at its start; every record follows as a frame of its own, so single records can
be read by offset. Of pages with equal payloads, one keeps the payload and the
others become revisit records that refer to it.

Null html counts as an empty payload, a null url is left out of the record and
a null page_id is never referred to. Rows that share a page_id and a payload
are all written alike.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import io
import re
import struct

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm.common import read
from plexus.session import run_folder

# Payloads from this size on are stored once.
REVISIT_BYTES = 1_000
ARCHIVE_BYTES = 128 << 20
DICTIONARY_BYTES = 64 << 10
# Record bytes on which a dictionary is trained, about.
TRAINING_BYTES = 4 << 20
COMPRESSION_LEVEL = 3
# The skippable frame that holds a dictionary, and the profile of revisit records, as published.
DICTIONARY_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:x-page:{}>"

RECORDS = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def with_revisits(pages: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Pages (page_id, url, html) as (page_id, url, payload, payload_bytes, digest, refers_to).

    Pages that repeat the payload of a larger page_id refer to the largest one and lose theirs.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    full = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumns({
        "payload_bytes": F.octet_length("payload").cast("long"), "digest": F.sha1("payload")})
    keepers = (full.where(F.col("payload_bytes") >= least_bytes).groupBy("digest")
               .agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))
    return full.join(keepers, "digest", "left").select(
        "page_id", "url", F.when(refers_to.isNull(), F.col("payload")).alias("payload"), "payload_bytes",
        "digest", refers_to.alias("refers_to"))


def _record(page: dict, date: str) -> bytes:
    """One WARC record around an HTTP response, or around its head alone for a revisit."""
    revisit = page["refers_to"] is not None
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {page['payload_bytes']}\r\n\r\n").encode() + (page["payload"] or b"")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: {RECORD_ID.format('' if page['page_id'] is None else page['page_id'])}",
            f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}"]
    if page["url"] is not None:
        url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"])
        head.append(f"WARC-Target-URI: {url}")
    if revisit:
        head += [f"WARC-Refers-To: {RECORD_ID.format(page['refers_to'])}", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _archives(records):
    """Split a stream of records into lists of at most about ARCHIVE_BYTES."""
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += len(record)
        if size >= ARCHIVE_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def pack_archive(records: list[bytes]) -> bytes:
    """A dictionary frame and one frame for each record; too few records go without a dictionary."""
    import zstandard

    sample, size = [], 0
    for record in records:
        sample.append(record[:DICTIONARY_BYTES])
        size += len(sample[-1])
        if size >= TRAINING_BYTES:
            break
    out, dictionary = io.BytesIO(), None
    if len(sample) >= 20 and size >= 8 * DICTIONARY_BYTES:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=512, d=8)
        content = dictionary.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        dictionary.precompute_compress(level=COMPRESSION_LEVEL)
    compressor = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL, dict_data=dictionary)
    for record in records:
        out.write(compressor.compress(record))
    return out.getvalue()


def write_archives(pages: DataFrame, folder: str) -> int:
    """Write ``pages``, as ``with_revisits`` returns them, to archives in ``folder``; how many records.

    A task that runs again writes the same files again, each moved into place when it is whole.
    """
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        task = TaskContext.get()
        records = (_record(page, date) for batch in batches
                   for start in range(0, batch.num_rows, 500) for page in batch.slice(start, 500).to_pylist())
        for number, archive in enumerate(_archives(records)):
            name = f"{root}/pages-{task.partitionId():06d}-{number:04d}.warc.zst"
            with store.open_output_stream(f"{name}.{task.taskAttemptId()}.part") as file:
                file.write(pack_archive(archive))
            store.move(f"{name}.{task.taskAttemptId()}.part", name)
            yield pa.RecordBatch.from_pydict({"records": pa.array([len(archive)], pa.int64())})

    return pages.mapInArrow(write, "records long").agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]


def unpack_archive(data: bytes):
    """The records of an archive as (headers, block)."""
    import zstandard

    dictionary = None
    if data[:4] == struct.pack("<I", DICTIONARY_FRAME):
        size = struct.unpack_from("<I", data, 4)[0]
        dictionary = zstandard.ZstdCompressionDict(data[8:8 + size])
        data = memoryview(data)[8 + size:]
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        data, read_across_frames=True), 1 << 20)
    while stream.readline():
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(": ")
            headers[name] = value.rstrip("\r\n")
        yield headers, stream.read(int(headers["Content-Length"]))
        stream.read(4)


def _page_of(record_id: str | None) -> int | None:
    number = re.search(r"(-?\d+)>$", record_id or "")
    return int(number[1]) if number else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, with payload sizes and digests taken anew where there is one."""
    def parse(batches):
        for batch in batches:
            for data in batch.column(0):
                rows = []
                for headers, block in unpack_archive(data.as_py()):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    revisit = headers["WARC-Type"] == "revisit"
                    rows.append({
                        "page_id": _page_of(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"),
                        "payload": None if revisit else payload,
                        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", head)[1]) if revisit else len(payload),
                        "payload_digest": base64.b32decode(headers["WARC-Payload-Digest"][5:]).hex() if revisit
                        else hashlib.sha1(payload).hexdigest(),
                        "record_type": headers["WARC-Type"], "refers_to": _page_of(headers.get("WARC-Refers-To"))})
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    archives = (spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
                .option("pathGlobFilter", "*.warc.zst").load(folder))
    return archives.select("content").mapInArrow(parse, RECORDS)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page and list the records as they read back."""
    folder = run_folder(spark, "page-archives")
    if not write_archives(with_revisits(read(spark, sf_dir, "pages", "page_id", "url", "html")), folder):
        return spark.createDataFrame([], RECORDS).drop("url", "payload")
    return read_archives(spark, folder).drop("url", "payload")
