"""Classifiers on held-out documents, vector search against all scores, archives against their pages."""

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from plexus.llm import language_id, quality, toxicity, vector_search, warc
from plexus.llm.cuckoo import CuckooFilter
from plexus.session import run_folder
from plexus.sources.tables import table_path


def test_language_of_held_out_documents(spark, sf_mid):
    found = language_id.predicted_languages(spark, sf_mid).where("held_out")
    known = spark.read.parquet(table_path(sf_mid, "documents")).select("doc_id", "lang")
    assert found.join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_text_without_letters(spark):
    model = language_id.fit_languages(pd.DataFrame(
        {"text": ["the cat and the dog", "der hund und die katze"] * 10, "label": ["en", "de"] * 10}))
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "123 !"), (4, "und die")], "doc_id long, text string")
    assert [r.lang_pred for r in language_id.identify_languages(rows, model).orderBy("doc_id").collect()][:3] == ["und"] * 3


def test_quality_of_held_out_documents(spark, sf_mid):
    found = quality.quality_scores(spark, sf_mid).where("held_out")
    labels = spark.read.parquet(table_path(sf_mid, "labels"))
    assert found.join(labels, "doc_id").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_toxicity_of_held_out_documents(spark, sf_mid):
    found = toxicity.toxicity_scores(spark, sf_mid).where("held_out")
    labels = spark.read.parquet(table_path(sf_mid, "labels"))
    judged = found.join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted"), F.avg("score"))
    shares = {r[0]: r[1:] for r in judged.collect()}
    assert shares[0][0] < 0.02 and shares[1][0] > 0.7 and shares[1][1] > shares[0][1] + 0.3


def test_toxicity_of_inflected_words(spark):
    # Made-up insults: one stem, with another ending in every text.
    endings = [a + b for a in "aeiou" for b in "bdfgklmnprst"]
    toxic = [f"{a} said that zwork{end} about it" for a, end in zip(endings, endings)]
    plain = [f"{a} said that {end}work about it" for a in endings for end in endings[:5]]
    rows = [(i, text, int(i < len(toxic))) for i, text in enumerate(toxic + plain)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    counter = toxicity.ToxicWords(model.parts)
    found = [model.scores[counter.count(set(toxicity.words_of(text)))] for text in ("you Zworkheit", "you work", "")]
    assert found[0] >= toxicity.TOXIC_SCORE > 0.1 > max(found[1:])


def test_search_equals_all_scores(spark):
    rng = np.random.default_rng(1)
    points = rng.integers(-50, 50, (700, 6))
    points[100:400] = points[100]
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(points)] + [(900, [1, 2])],
                                  "id long, vector array<long>")
    vector_search_rows = vector_search.top_inner_products(table, table.where("id % 50 = 0"), 7).collect()
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search_rows}
    want = {}
    for query in range(0, 700, 50):
        scores = points @ points[query]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:7]
        want |= {(query, rank): (i, scores[i]) for rank, i in enumerate(best, 1)}
    assert got == want


def test_archives_read_back(spark):
    big = "<p>é</p>" * 200
    pages = [(1, "http://a.example/x y", big), (2, None, big), (3, "http://b.example", "small"), (4, "u", "small"), (5, "v", None)]
    folder = run_folder(spark, "test-archives")
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert warc.write_archives(warc.with_revisits(table), folder) == 5
    rows = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    assert rows[1].url == "http://a.example/x%20y"


def test_archive_with_dictionary():
    records = [b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % (6000 + i) + bytes([65 + i % 20, 66]) * 3000 + b"x" * i + b"\r\n\r\n"
               for i in range(120)]
    packed = warc.pack_archive(records)
    assert packed[:4] == b"\x5d\x2a\x4d\x18"
    assert [len(block) for _, block in warc.unpack_archive(packed)] == [6000 + i for i in range(120)]


def test_cuckoo_filter_forgets():
    keys = np.random.default_rng(2).integers(0, 1 << 63, 5000, np.uint64)
    made = CuckooFilter.of(keys)
    assert made.contains(keys).all()
    made.delete(keys[:2500])
    assert made.contains(keys[2500:]).all() and made.contains(keys[:2500]).mean() < 0.01
