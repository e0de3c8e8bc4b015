"""Ranked search for whole texts by the words they share with documents.

A document's score for a query item adds up, over the item's words, a weight of
the word (rarer is higher) times an impact that grows with its occurrences and
falls with the document's length. All values are integers, so results don't
depend on how documents are dealt out.

Each task turns its documents into impact lists, one for each word of the
items, highest impact first, and answers all items on them by best positions:
the lists are read in step, every document met is looked up in all other lists
at once, and all places found that way count as seen. In each list, the first
place not yet seen bounds what an unseen document can still add. Reading stops
once the sum of these bounds is below the k-th best score. Tasks return k
documents for each item, which Spark merges, so documents are never shuffled.

Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z
lower-cased, and are compared by 64-bit hashes. Null and empty texts have no
words and are never found. Equal scores go to the smaller doc_id, and to a
document without one last. Rows that share a doc_id are separate documents;
rows that share an item_id are one item with the words of its different texts.
Further columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plexus.llm.common import WordHasher, blocks, read, stored

RESULTS = 10
# Bytes of item text whose words are looked for in one pass over the documents, about.
PASS_BYTES = 8 << 20
# Entries of the impact lists that a task holds at once, about (40 bytes each).
HELD_ENTRIES = 4_000_000
# Places read from each list before the first check; doubled after each.
FIRST_STEP = 32
# Share of a word's saturation that depends on the document's length, in hundredths.
LENGTH_SHARE = 75
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
NO_DOCUMENT = (1 << 63) - 1


class ImpactLists:
    """The documents that hold each word, by falling impact."""

    def __init__(self, words: int, word: np.ndarray, document: np.ndarray, impact: np.ndarray, doc_ids: np.ndarray):
        """One entry for each word of a document, documents ascending; words and documents are numbers from 0."""
        by_document = np.argsort(word, kind="stable")
        by_impact = np.lexsort((-impact, word))
        self.starts = np.searchsorted(word[by_document], np.arange(words + 1))
        self.documents, self.impacts = document[by_impact], impact[by_impact]
        self.holders, places = document[by_document], np.empty(len(word), np.int64)
        places[by_impact] = np.arange(len(word))
        self.places, self.doc_ids = places[by_document], doc_ids

    def search(self, words: np.ndarray, repeats: np.ndarray, k: int,
               best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The k best (scores, doc_ids) of the lists' documents and of ``best``, found elsewhere."""
        lists = [(self.starts[word], self.starts[word + 1], times) for word, times in zip(words, repeats)
                 if self.starts[word] < self.starts[word + 1]]
        # One place more than the list has, which is never seen.
        seen = [np.zeros(end - start + 1, bool) for start, end, _ in lists]
        first_unseen = [0] * len(lists)
        met = np.zeros(len(self.doc_ids), bool)
        depth, step = 0, FIRST_STEP
        while lists:
            read_now = np.zeros(len(met), bool)
            for start, end, _ in lists:
                read_now[self.documents[start + depth:min(end, start + depth + step)]] = True
            new = np.flatnonzero(read_now & ~met)
            met[new] = True
            scores = np.zeros(len(new), np.int64)
            limit = 0
            for number, (start, end, times) in enumerate(lists):
                holders = self.holders[start:end]
                at = np.minimum(np.searchsorted(holders, new), len(holders) - 1)
                holds = holders[at] == new
                places = self.places[start + at[holds]]
                scores[holds] += times * self.impacts[places]
                seen[number][places - start] = True
                first = first_unseen[number] = first_unseen[number] + int(seen[number][first_unseen[number]:].argmin())
                limit += int(times * self.impacts[start + first]) if start + first < end else 0
            best = _merged(best, (scores, self.doc_ids[new]), k)
            if limit <= 0 or (len(best[0]) == k and limit < best[0][-1]):
                break
            depth, step = depth + step, 2 * step
        return best


def _merged(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of two sets of (scores, doc_ids), without scores of 0."""
    use = other[0] >= (one[0][-1] if len(one[0]) == k else 1)
    scores, ids = np.concatenate([one[0], other[0][use]]), np.concatenate([one[1], other[1][use]])
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _word_counts(texts: pa.Array, hasher: WordHasher, known: np.ndarray):
    """(words, known words, their counts) of each text; known words are places in ``known``, sorted hashes."""
    for _, data, offsets in blocks(texts):
        hashes, before = hasher(data, offsets)
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        found = np.flatnonzero(known[place] == hashes)
        text = np.searchsorted(before, found, "right") - 1
        keys, counts = np.unique(text * len(known) + place[found], return_counts=True)
        edges = np.searchsorted(keys, np.arange(len(offsets)) * len(known))
        for row, size in enumerate(np.diff(before)):
            own = slice(edges[row], edges[row + 1])
            yield int(size), keys[own] - row * len(known), counts[own]


def _counted(docs: DataFrame, hasher: WordHasher, known: np.ndarray) -> DataFrame:
    """(doc_id, size, words, counts) of every document with words; only known words are listed."""
    def count(batches):
        for batch in batches:
            rows = [(doc_id, size, words.astype("<u4").tobytes(), counts.astype("<u4").tobytes()) for doc_id, (size, words, counts)
                    in zip(batch.column(0).to_pylist(), _word_counts(batch.column(1), hasher, known)) if size]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))], names=["doc_id", "size", "words", "counts"])

    named = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_DOCUMENT)), "text")
    return stored(named.mapInArrow(count, "doc_id long, size long, words binary, counts binary"), "word-counts")


def _holders(counted: DataFrame, words: int) -> np.ndarray:
    """The number of documents that hold each known word."""
    def add(batches):
        held = np.zeros(words, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), minlength=words)
        word = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(held[word])], names=["word", "held"])

    total = np.zeros(words, np.int64)
    for word, held in counted.select("words").mapInArrow(add, "word long, held long").groupBy("word").sum("held").collect():
        total[word] = held
    return total


def _search(docs: DataFrame, items: list[tuple[str | None, list[str]]], k: int) -> DataFrame:
    """(item_id, doc_id, score): at least the k best documents of each item."""
    hasher = WordHasher(SEPARATORS)
    texts = pa.array(["\n".join(texts) for _, texts in items], pa.large_string())
    known = np.unique(np.concatenate([np.zeros(1, np.uint64), *(
        hasher(data, offsets)[0] for _, data, offsets in blocks(texts))]))
    asked = [(item_id, words, counts) for (item_id, _), (_, words, counts) in zip(items, _word_counts(texts, hasher, known))]
    counted = _counted(docs, hasher, known)
    documents, length = counted.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * _holders(counted, len(known)) + 1))).astype(np.int64)

    def search(batches):
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        held, entries = [], 0

        def answer():
            doc_ids, sizes, words, counts = (np.concatenate(parts) for parts in zip(*held))
            document = np.repeat(np.arange(len(doc_ids)), sizes[:, 1])
            spread = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes[:, 0] * documents // length
            impact = weights[words] * (1_000_000_000 * counts // (1000 * counts + 8 * spread[document]))
            lists = ImpactLists(len(known), words, document, impact, doc_ids)
            for number, (_, own, repeats) in enumerate(asked):
                best[number] = lists.search(own, repeats, k, best[number])

        for batch in batches:
            doc_ids, sizes, words, counts = (column.to_pylist() for column in batch.columns)
            held.append((np.array(doc_ids, np.int64), np.array([(size, len(own) // 4) for size, own in zip(sizes, words)], np.int64),
                         *(np.frombuffer(b"".join(column), "<u4").astype(np.int64) for column in (words, counts))))
            entries += len(held[-1][2])
            if entries > HELD_ENTRIES:
                answer()
                held, entries = [], 0
        if held:
            answer()
        for (item_id, _, _), (scores, doc_ids) in zip(asked, best):
            yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(scores), pa.string()), pa.array(doc_ids), pa.array(scores)],
                                             names=["item_id", "doc_id", "score"])

    return counted.mapInArrow(search, "item_id string, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents of ``docs`` (doc_id, text) that best match each of ``items`` (item_id, text)."""
    texts = items.where(F.length("text") > 0).groupBy(F.col("item_id").cast("string").alias("item_id")).agg(
        F.array_sort(F.collect_set("text")).alias("texts"))
    size = texts.agg(F.sum(F.octet_length(F.array_join("texts", "")))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    found = None
    for number in range(passes):
        own = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        part = _search(docs, [tuple(row) for row in own], k)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("item_id").cast(items.schema["item_id"].dataType).alias("item_id"), F.col("rank").cast("int").alias("rank"),
        F.nullif("doc_id", F.lit(NO_DOCUMENT)).alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return rank_documents(read(spark, sf_dir, "documents", "doc_id", "text"), read(spark, sf_dir, "benchmark", "item_id", "text"))
