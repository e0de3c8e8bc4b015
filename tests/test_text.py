"""Article text queries: SQL statements, brute-force checks and split laws."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plexus.functions.text import clean_text
from plexus.operators import text as X
from plexus.plans import text as jobs
from plexus.sources.tables import read_table


def test_clean_text_example(spark):
    # Made-up text for the test: a tab, a quote-laden phrase and a line break.
    df = spark.createDataFrame([("\tIt's 2 \"Big\"\nNews",)], "t string")
    assert df.select(clean_text(F.col("t"))).first()[0] == "its  bignews"


def test_tfidf_example(spark):
    docs = spark.createDataFrame([(1, "aa bb aa"), (2, "aa cc"), (3, "aa bb")],
                                 "doc_id long, text string")
    weights = {(r.doc_id, r.term): r.weight
               for r in X.tfidf(X.documents(docs), 3).collect()}
    assert weights[(1, "aa")] == pytest.approx(0.8408, abs=1e-4)
    assert weights[(1, "bb")] == pytest.approx(0.5413, abs=1e-4)
    assert weights[(2, "cc")] == pytest.approx(0.8610, abs=1e-4)


def test_tfidf_counts_whole_documents_in_tasks_of_bounded_size(spark):
    # Made-up texts: one id on two rows, one empty text and one missing.
    docs = X.documents(spark.createDataFrame([(1, "aa bb"), (1, "aa"), (2, "aa cc"), (3, ""), (4, None)],
                                             "doc_id long, text string"))
    n = 50 * X.DOCUMENTS_IN_TASK
    weights = X.tfidf(docs, n)
    plan = weights._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(doc_id#\d+L?, 50\)", plan)) == 3
    assert not re.search(r"hashpartitioning\(doc_id#\d+L?, term", plan)
    idf = {"aa": math.log((1 + n) / 3) + 1, "bb": math.log((1 + n) / 2) + 1, "cc": math.log((1 + n) / 2) + 1}
    want = {}
    for doc, counts in ((1, {"aa": 2, "bb": 1}), (2, {"aa": 1, "cc": 1})):
        norm = math.hypot(*(c * idf[term] for term, c in counts.items()))
        want |= {(doc, term): pytest.approx(c * idf[term] / norm) for term, c in counts.items()}
    assert {(r.doc_id, r.term): r.weight for r in weights.collect()} == want


def _python_tokens(text):
    import regex
    return regex.findall(r"[\p{L}\p{N}_]{2,}", text.lower())


@pytest.mark.parametrize("tables", ["sf_mid", "odd_dir"])
def test_stop_words_and_sublinear_against_python(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    words = set(X.english_stop_words(spark))
    rows = read_table(spark, data_dir, "articles").where("text is not null").collect()
    want_tokens = {r.doc_id: [t for t in _python_tokens(r.text) if t not in words] for r in rows}
    got_tokens = {r.doc_id: r.tokens for r in jobs.remove_stop_words(spark, data_dir).collect()}
    assert got_tokens == want_tokens
    terms = {d: t + [f"{a} {b}" for a, b in zip(t, t[1:])] for d, t in want_tokens.items()}
    df = Counter(term for t in terms.values() for term in set(t))
    n = len(terms)
    want = {}
    for d, t in terms.items():
        raw = {term: (1 + math.log(c)) * (math.log((1 + n) / (1 + df[term])) + 1)
               for term, c in Counter(t).items() if df[term] >= 5}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        want.update({(d, term): v / norm for term, v in raw.items()})
    got = {(r.doc_id, r.term): r.weight for r in jobs.sublinear_tfidf_weights(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    n_docs, n_terms = jobs.sublinear_matrix_shape(spark, data_dir)
    assert (n_docs, n_terms) == (n, sum(1 for c in df.values() if c >= 5))
