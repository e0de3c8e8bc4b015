"""Ranked search against scoring every document in plain Python."""

import math
import re
from collections import Counter

import pytest

from plexus.llm import lexical_search
from plexus.sources.tables import table_path

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return [word.translate(LOWER) for word in WORD.findall(text or "")]


def expected(docs, items, k=10):
    counts = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    counts = [(doc_id, own) for doc_id, own in counts if own]
    n, length = len(counts), sum(own.total() for _, own in counts)
    held = Counter(word for _, own in counts for word in own)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, own in counts:
            m = 25 + 75 * own.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[word] + 1))) * (
                1_000_000_000 * own[word] // (1000 * own[word] + 8 * m)) for word in words(text))
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("held", [lexical_search.HELD_ENTRIES, 5_000])
def test_matches_equal_scoring_every_document(spark, odd_dir, monkeypatch, held):
    monkeypatch.setattr(lexical_search, "HELD_ENTRIES", held)
    monkeypatch.setattr(lexical_search, "FIRST_STEP", 2)
    docs, items = (spark.read.parquet(table_path(odd_dir, name)).select(key, "text").collect()
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, lexical_search.benchmark_matches(spark, odd_dir).collect())) == expected(docs, items)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "PASS_BYTES", 20)
    texts = [None, "", " .,", "Zebra ½ apple", "apple zebra", "apple zebra", "pear", "é É _x_ 7", "pear " * 5000] + ["filler"] * 9
    docs = [(at, text) for at, text in enumerate(texts)] + [(4, "apple zebra")]
    items = [("a", "ZEBRA zebra apple"), ("b", "é 7"), ("c", None), ("d", "nowhere"), ("e", "pear, PEAR"), ("f", "")]
    table = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, score string")
    asked = spark.createDataFrame(items + items[:1], "item_id string, text string")
    found = sorted(map(tuple, lexical_search.rank_documents(table, asked, 3).collect()))
    assert found == expected(docs, items, 3)
    assert [row[2] for row in found if row[0] == "a"] == [3, 4, 4]


def test_empty_tables_and_missing_ids(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    none, nothing = spark.createDataFrame([], docs), spark.createDataFrame([], items)
    some = spark.createDataFrame([(None, "a b"), (1, "a b"), (2, "c"), (3, "d")], docs)
    asked = spark.createDataFrame([(None, "a")], items)
    assert lexical_search.rank_documents(none, asked).count() == 0
    assert lexical_search.rank_documents(some, nothing).count() == 0
    assert [tuple(row)[:3] for row in lexical_search.rank_documents(some, asked).sort("rank").collect()] == [(None, 1, 1), (None, 2, None)]
