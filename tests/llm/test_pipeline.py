"""Pipeline stages on small made-up documents with odd rows and clashing column names."""

import pytest

import corpus_pipeline
from plexus.llm import bpe, language_id, vector_search
from plexus.sources.tables import table_path

WORDS = ["".join(chr(97 + i * 7919 // 26 ** place % 26) for place in range(4)) for i in range(300)]
SHARED = "this very line stands in several documents"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with labels by one insult, a benchmark item and documents."""
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = [f"{' '.join(WORDS[i:i + 12])} {'zonkhead ' * 3 if i % 4 == 0 else ''}{i}" for i in range(200)]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(200)]
    passage = " ".join(f"bench{i}" for i in range(15))
    texts += [None, "", *(f"{SHARED}\nown words {name * 5}" for name in "abc"), " ".join(WORDS), " ".join(WORDS) + " more",
              f"start {passage} end"]
    rows = [(i, text, "en", "web", len(text or ""), -i, "d", "w", "h", "r", i) for i, text in enumerate(texts)]
    columns = ("doc_id long, text string, lang string, source string, n_chars long, toxicity int, _doc string, _words string, "
               "_holder string, _repeat string, n_words int")
    for name, data, kind in (("documents", rows, columns), ("labels", labels, "doc_id long, quality int, toxic int"),
                             ("benchmark", [(1, passage)], "item_id long, text string")):
        spark.createDataFrame(data, kind).write.parquet(table_path(folder, name))
    return folder


def test_stages_take_effect_and_keep_columns(spark, tables):
    docs = spark.read.parquet(table_path(tables, "documents"))
    columns, first = docs.columns, {row.doc_id: row for row in docs.collect()}
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "test")
        assert docs.columns == columns, name
        left[name] = {row.doc_id: row for row in docs.collect()}
    assert set(first) - set(left["toxicity"]) == set(range(0, 200, 4))
    lines = left["line dedup"]
    assert [SHARED in lines[i].text for i in (202, 203, 204)] == [False, False, True]
    assert set(lines) - set(left["near-duplicate dedup"]) == {206}
    last = left["benchmark decontamination"]
    assert last[207].text == "start end" and last[207].n_chars == 9
    assert all(row[5:] == first[i][5:] for i, row in last.items())

    ids = {row.doc_id: list(row.ids) for row in corpus_pipeline.STAGES[-1][1](spark, docs, tables).collect()}
    encoding = bpe._encoding(bpe.read_ranks())
    assert ids == {i: encoding.encode_ordinary(row.text or "") for i, row in last.items()}


def test_pipeline_of_no_documents(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(table_path(tables, name)).limit(0).write.parquet(table_path(str(tmp_path), name))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_repeated_queries_are_one(spark):
    rows = [(0, [5, 1]), (0, [5, 1]), *((i, [i, 0]) for i in range(1, 9))]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    found = vector_search.top_inner_products(vectors, vectors.where("id = 0"), 4).sort("rank").collect()
    assert [(row.rank, row.vec_id) for row in found] == [(1, 8), (2, 7), (3, 6), (4, 5)]


def test_texts_without_letters_have_no_language(spark):
    import pandas as pd

    model = language_id.fit_languages(pd.DataFrame({"text": ["some words", "ein paar"] * 5, "label": ["en", "de"] * 5}))
    docs = spark.createDataFrame([("½",), ("² 3_",), ("é",), (None,)], "text string")
    assert [row.lang_pred == "und" for row in language_id.identify_languages(docs, model).collect()] == [True, True, False, True]
