"""Near-duplicate documents by MinHash bands and odd sketches.

A document's set holds its distinct runs of five words (white space separates
words, A-Z is lower-cased); a document of fewer words has one run, and one
without words has none and is linked with nothing. Documents whose sets have a
Jaccard similarity of at least 0.75 are linked, directly or through others.

Documents with equal sets are one from the start. The others meet in buckets of
equal MinHash bands. Two odd sketches, parity bitmaps of the MinHash samples and
of the whole set, sort out chance meetings by the number of bits that differ;
what remains is confirmed on the full sets. To link a large group without
comparing all of its pairs, every member first meets one leader of its bucket,
the document with the smallest share of runs that no other one holds. Documents
that are still in different groups are compared further if the runs that they
share with anyone are enough for a link.

Null texts count as empty. Rows that share a doc_id are one document; rows
without one are linked with nothing and kept. Further columns are kept.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm.common import WordHasher, blocks, mix, read, stored, unused_name
from plexus.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
# A pair just similar enough shares none of the bands once in 190,000 times.
BANDS, BAND_ROWS = 32, 4
SKETCH_BITS = 512
# A pair just similar enough is estimated below this once in 180,000 times.
LEAST_ESTIMATE = 0.54
# Parity bitmap of all shingles: tells sets of up to a thousand shingles or so apart more sharply.
PARITY_BITS = 512
# Standard deviations by which the differing bits of similar sets may exceed what is expected.
PARITY_SLACK = 5
# Buckets get further leaders as long as these link at least this share of the documents they meet.
LEAST_LINKED = 0.05
# Documents of a bucket that one task compares with the others of it.
SLICE_ROWS = 1_000


def shingle_sets(column: pa.Array):
    """The sorted distinct 64-bit shingles of each text, in order."""
    hasher = WordHasher()
    for _, data, offsets in blocks(column):
        words, ends = hasher(data, offsets)
        for start, end in zip(ends[:-1], ends[1:]):
            own = words[start:end]
            runs = max(1, len(own) - SHINGLE_WORDS + 1) if len(own) else 0
            joined = np.full(runs, min(len(own), SHINGLE_WORDS), np.uint64)
            for k in range(min(len(own), SHINGLE_WORDS)):
                joined = joined * np.uint64(0x9E3779B97F4A7C15) + own[k:k + runs]
            yield np.unique(mix(joined))


def _odd_sketch(values: np.ndarray, bits: int) -> np.ndarray:
    """Bitmap of the places that an odd number of the values falls on."""
    counts = np.bincount((values % np.uint64(bits)).astype(int), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_id, sketch, parity, bands) of every document."""
    samples = BANDS * BAND_ROWS

    def sign(batches):
        from xxhash import xxh3_128_digest

        rng = np.random.default_rng(7)
        factors = rng.integers(0, 1 << 63, samples, np.uint64) * np.uint64(2) + np.uint64(1)
        numbers = np.arange(samples, dtype=np.uint64)
        places = rng.integers(0, 1 << 63, BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            sizes, ids, sketches, parities, bands = [], [], [], [], []
            for shingles in shingle_sets(batch.column(1)):
                sizes.append(len(shingles))
                ids.append(xxh3_128_digest(shingles.tobytes()))
                if not len(shingles):
                    sketches.append(None)
                    parities.append(None)
                    bands.append(None)
                    continue
                least = np.array([(shingles * factor).min() for factor in factors])
                sketches.append(_odd_sketch(mix(least + numbers), SKETCH_BITS))
                parities.append(_odd_sketch(shingles, PARITY_BITS))
                keys = (mix(least).reshape(BANDS, BAND_ROWS) * places).sum(1) + np.arange(BANDS, dtype=np.uint64)
                bands.append(mix(keys).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                 *(pa.array(x, pa.list_(pa.int64())) for x in (sketches, parities, bands))],
                names=["doc_id", "n_shingles", "set_id", "sketch", "parity", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_id binary, sketch array<long>, parity array<long>, bands array<long>")


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity from the bits in which two odd sketches of MinHash samples differ."""
    differ = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    inside = F.greatest(1 - 2 * differ / SKETCH_BITS, F.lit(1e-9))
    return 1 + F.log(inside) * (SKETCH_BITS / (4 * BANDS * BAND_ROWS))


def _on_side(sketches: DataFrame, side: str) -> DataFrame:
    """``sketches`` with its columns in flat form, named for the documents in the column ``side``."""
    parity = [F.coalesce(F.get("parity", F.lit(k)), F.lit(0)).alias(f"parity{k}_{side}") for k in range(PARITY_BITS // 64)]
    return sketches.select(*(F.col(name).alias(side if name == "id" else f"{name}_{side}")
                             for name in sketches.columns if name != "parity"), *parity)


def _sets_may_be_similar() -> Column:
    """Whether sizes and parity bitmaps of the sets a and b leave it open that they are similar.

    Similar sets have a fixed share of their joint size in common, so each
    must hold that many shingles that occur in other sets at all, and they
    differ in at most the rest. Each differing shingle flips one bit of the
    parity bitmap, so no more bits than that can differ; in large sets flips
    cancel out, and fewer are expected.
    """
    a, b = F.col("size_a"), F.col("size_b")
    common = F.least("shared_a", "shared_b") * (100 + SIMILAR_PERCENT) >= (a + b) * SIMILAR_PERCENT
    differ = reduce(add, (F.bit_count(F.col(f"parity{k}_a").bitwiseXOR(F.col(f"parity{k}_b")))
                          for k in range(PARITY_BITS // 64)))
    most = (a + b) * ((100 - SIMILAR_PERCENT) / (100 + SIMILAR_PERCENT)) + 1e-6
    share = (1 - F.exp(most * (-2 / PARITY_BITS))) / 2
    expected = PARITY_BITS * share + PARITY_SLACK * F.sqrt(PARITY_BITS * share * (1 - share))
    return common & (differ <= most) & (differ <= expected)


def _samples_look_similar() -> Column:
    return estimated_similarity(F.col("sketch_a"), F.col("sketch_b")) >= LEAST_ESTIMATE


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(id, shingles) of the documents in ``wanted`` (id)."""
    def gather(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in shingle_sets(batch.column(1))], pa.binary())],
                names=["id", "shingles"])

    found = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(wanted, "id", "left_semi")
    return found.mapInArrow(gather, "id long, shingles binary")


def _shared_counts(sets: DataFrame) -> DataFrame:
    """(id, shared): how many shingles of each set other sets hold, too; without sets that share none."""
    def spread(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                own = [np.frombuffer(x.as_buffer(), np.int64) for x in part.column(1)]
                ids = np.repeat(part.column(0).to_numpy(), [len(x) for x in own])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(own)), pa.array(ids)], names=["shingle", "id"])

    single = (sets.select("id", "shingles").mapInArrow(spread, "shingle long, id long")
              .groupBy("shingle").agg(F.count("*").alias("holders"), F.min("id").alias("id")).where("holders = 1")
              .groupBy("id").agg(F.count("*").alias("single")))
    sizes = sets.select("id", (F.octet_length("shingles") / 8).cast("long").alias("size"))
    return sizes.join(single, "id", "left").select("id", (F.col("size") - F.coalesce("single", F.lit(0))).alias("shared"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar on their full sets."""
    def confirm(batches):
        for batch in batches:
            similar = []
            for left, right in zip(batch.column(2), batch.column(3)):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = len(np.intersect1d(left, right, assume_unique=True))
                similar.append(100 * both >= SIMILAR_PERCENT * (len(left) + len(right) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(similar, pa.bool_()))

    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    return (pairs.join(first, "a").join(second, "b").select("a", "b", "of_a", "of_b")
            .mapInArrow(confirm, "a long, b long"))


def _likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) that sizes and both sketches leave open."""
    sided = pairs.join(_on_side(sketches, "a"), "a").join(_on_side(sketches, "b"), "b")
    return sided.where(_sets_may_be_similar() & _samples_look_similar()).select(*pairs.columns)


def _links_to_leaders(members: DataFrame, sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) of each document with one leader b of its buckets.

    Buckets whose documents stay apart from their leader get another one, until
    new leaders link few. ``members`` is (id, bucket, single_share).
    """
    found, waiting = None, members
    while True:
        leaders = waiting.groupBy("bucket").agg(F.min(F.struct("single_share", "id")).alias("leader"))
        led = waiting.join(leaders, "bucket").where("id <> leader.id")
        met = led.groupBy(F.col("id").alias("a"), F.col("leader.id").alias("b")).agg(F.count("*").alias("meetings"))
        # Each document tries the leader that it meets most often.
        tried = _likely(met, sketches).groupBy("a").agg(F.max_by("b", F.struct("meetings", -F.col("b"))).alias("b"))
        links = stored(_confirmed(tried, sets), "links")
        found = links if found is None else found.unionByName(links)
        if links.count() <= LEAST_LINKED * met.select("a").distinct().count():
            return found
        linked = links.select(F.col("a").alias("id")).unionByName(links.select(F.col("b").alias("id"))).distinct()
        waiting = stored(led.select(*members.columns).join(linked, "id", "left_anti"), "buckets")


def _links_across_groups(members: DataFrame, groups: DataFrame, sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between documents of one bucket that are in different groups so far."""
    rows = members.select("id", "bucket").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "bucket", F.coalesce("root", "id").alias("root"))
    mixed = (rows.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
             .where("low < high").select("bucket", F.ceil(F.col("n") / SLICE_ROWS).cast("int").alias("slices")))
    rows = rows.join(mixed, "bucket")
    sizes = sketches.drop("sketch")
    first = (rows.withColumn("slice", F.pmod(F.xxhash64("id"), "slices").cast("int"))
             .select("bucket", "slice", F.col("id").alias("a"), F.col("root").alias("root_a")).join(_on_side(sizes, "a"), "a"))
    second = (rows.select("bucket", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
                          F.col("id").alias("b"), F.col("root").alias("root_b")).join(_on_side(sizes, "b"), "b"))
    near = ((F.col("one.bucket") == F.col("other.bucket")) & (F.col("one.slice") == F.col("other.slice"))
            & (F.col("root_a") < F.col("root_b")) & _sets_may_be_similar())
    pairs = first.alias("one").join(second.alias("other"), near).select("a", "b").distinct()
    return stored(_confirmed(_likely(pairs, sketches), sets), "links")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest doc_id that each row's document is linked with."""
    signed = stored(signatures(docs), "signatures")
    distinct = stored(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_id")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"),
             *(F.first(name).alias(name) for name in ("sketch", "parity", "bands"))),
        "distinct-sets")
    members = distinct.select("id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(members.join(shared, "bucket"), "buckets")
    sets = stored(_full_sets(docs, members.select("id").distinct()), "shingle-sets")
    # A set that shares too few shingles with all others together can't be similar to one of them.
    sketches = stored(distinct.select("id", "size", "sketch", "parity").join(_shared_counts(sets), "id")
                      .where(100 * F.col("shared") >= SIMILAR_PERCENT * F.col("size")), "sketches")
    members = stored(members.join(sketches.select("id", (1 - F.col("shared") / F.col("size")).alias("single_share")), "id"),
                     "buckets")

    links = _links_to_leaders(members, sketches, sets)
    groups = connected_components(links)
    further = _links_across_groups(members, groups, sketches, sets)
    if not further.isEmpty():
        groups = connected_components(further.unionByName(
            groups.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    roots = (distinct.select("set_id", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("set_id", F.coalesce("root", "id").alias("component_id")))
    found = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
    return found.join(roots, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def keep_first_of_groups(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are linked with one of a smaller doc_id."""
    repeat = unused_name(docs, "_repeat")
    repeats = near_duplicate_groups(docs).where("component_id < doc_id").select(F.col("doc_id").alias(repeat))
    return docs.join(repeats, F.col("doc_id") == F.col(repeat), "left_anti")


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Set size, group and whether it is kept, for every document."""
    return near_duplicate_groups(read(spark, sf_dir, "documents", "doc_id", "text")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
