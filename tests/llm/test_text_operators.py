"""Text operators against plain versions of what they compute, on small rows with odd ones among them."""

import hashlib
import math
import re
from collections import defaultdict

import numpy as np
import pytest

from plexus.llm import bpe, decontaminate, line_dedup, near_dedup, pii

WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll larch maple north ocean".split()
LONG = " ".join(WORDS[(i * i + i // 7) % 15] + str(i % 13) for i in range(400))
# Made-up texts: copies, shared lines, an item's passage, nulls, empties and text beyond ASCII.
TEXTS = [
    None, "", " \t\n", "one two", LONG, LONG, LONG.replace("cedar3", "CEDAR3"), LONG + " end of a near copy",
    LONG[: len(LONG) // 2], "Shared line of at least twenty chars\nown line é", "own\n shared LINE of at least twenty chars\t",
    "shared line of at least twenty chars", "ünïcode wörds ärè fine\r\n" * 3,
    "before " + " ".join(WORDS[:12]) + " after", "x" * 3000 + "  tail's end\n\n", "short item",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "other", i * 2) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, keys string, n_words long")


def lowered(text):
    return (text or "").encode().lower().decode()


def test_tokens_are_those_of_the_whole_text(docs):
    ranks = bpe.read_ranks()
    encoding = bpe._encoding(ranks)
    for chunk in (bpe.CHUNK_CHARS, 200):
        rows = bpe.decode_ids(bpe.encode_texts(docs, ranks, chunk, 40), ranks).collect()
        assert len(rows) == len(TEXTS)
        for row in rows:
            assert row.ids == encoding.encode_ordinary(TEXTS[row.doc_id] or "")
            assert bytes(row.decoded).decode() == (TEXTS[row.doc_id] or "")


def test_shared_lines_stay_in_the_newest_document(docs):
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, line_dedup.build_index(docs)).collect()}
    keys = defaultdict(set)
    for i, text in enumerate(TEXTS):
        for line in lowered(text).split("\n"):
            keys[line.strip(" \t\r\x0b\x0c")].add(i)
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        kept = [line for line in lines if not (
            len(key := lowered(line).strip(" \t\r\x0b\x0c")) >= 20 and len(keys[key]) >= 3 and max(keys[key]) != i)]
        assert (rows[i].n_lines, rows[i].n_dropped, rows[i].text) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_line_index_grows_and_shrinks(docs):
    def decisions(index):
        return sorted((r.doc_id, sorted(map(bytes, r["keys"]))) for r in line_dedup.repeated_lines(index).collect())

    old, new = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")
    whole = line_dedup.build_index(docs)
    assert decisions(whole)
    assert decisions(line_dedup.add_documents(line_dedup.build_index(old), new)) == decisions(whole)
    assert decisions(line_dedup.remove_documents(whole, new.select("doc_id"))) == decisions(line_dedup.build_index(old))


def test_benchmark_passages_are_found_and_removed(spark, docs):
    items = spark.createDataFrame([(1, " ".join(WORDS[:11])), (2, "Short ITEM"), (2, "Short ITEM"), (3, None), (None, "two")],
                                  "item_id long, text string")
    marked = decontaminate.mark_passages(docs, items)
    found = {r.doc_id: (len(r.hit_words), r.hit_items) for r in marked.collect() if r.hit_words}
    assert found == {3: (1, []), 13: (11, ["1"]), 15: (2, ["2"])}
    cleaned = {r.doc_id: r.text for r in decontaminate.remove_passages(marked).collect()}
    assert cleaned[13] == "before larch after" and cleaned[15] == "" and cleaned[4] == LONG


def test_groups_equal_those_of_all_pairs(docs):
    sets = []
    for text in TEXTS:
        words = re.findall(r"[^ \t-\r]+", lowered(text))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, left in enumerate(sets):
            for b, right in enumerate(sets):
                if left and right and 100 * len(left & right) >= 75 * len(left | right):
                    group[a] = group[b] = min(group[a], group[b])
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert rows == {i: (len(sets[i]), group[i]) for i in range(len(TEXTS))}
    assert near_dedup.keep_first_of_groups(docs).count() == sum(group[i] == i for i in range(len(TEXTS)))


def test_personal_data_spans(spark):
    # Invented identifiers, some of them malformed on purpose.
    texts = ["é a@b.c_d@e.f x@y 1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111 1111 1111 +1 (499) 555-6503.", None, ""]
    texts += [f"my badge number a{i}@mail.example" for i in range(6)] + ["my badge number ZX-99812"]
    found = {r.doc_id: r for r in pii.find_personal_data(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [tuple(s) for s in found[0].spans] == [(2, 0, 7), (7, 0, 13), (18, 1, 25), (26, 1, 33)]
    assert [tuple(s) for s in found[1].spans] == [(0, 2, 19), (20, 3, 37)]
    assert found[2].found == found[3].found == []
    assert [tuple(s) for s in found[10].found] == [(16, 4, 24)]


def test_context_reaches_over_earlier_tokens(spark):
    # Invented identifiers; the context of each holds another token with a digit.
    texts = [f"form77b badge a{i}@mail.example" for i in range(6)] + ["form77b badge ZX-99812"]
    found = {r.doc_id: r.found for r in pii.find_personal_data(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [tuple(s) for s in found[6]] == [(14, 4, 22)]


def test_contexts_are_followed_to_the_end(spark):
    # Context k holds the values of steps k and k + 1, and only step 0 is known.
    edges = [(f"context {k}", f"value {step} {i}") for k in range(6) for step in (k, k + 1) for i in range(5)]
    trusted = pii.trusted_contexts(spark.createDataFrame(edges, "context string, value string"),
                                   spark.createDataFrame([(f"value 0 {i}",) for i in range(5)], "value string"))
    assert {r.context for r in trusted.collect()} == {f"context {k}" for k in range(6)}


def test_sketches_hardly_ever_miss_a_similar_pair():
    samples, bits = near_dedup.BANDS * near_dedup.BAND_ROWS, near_dedup.SKETCH_BITS
    places = np.arange(bits + 1)
    estimates = 1 + np.log(np.maximum(1 - 2 * places / bits, 1e-9)) * bits / (4 * samples)
    # Chances of each number of differing bits, while samples that differ flip two bits each.
    chances, missed = np.eye(1, bits + 1)[0], 0.0
    for differing in range(samples + 1):
        share = math.comb(samples, differing) * 0.25 ** differing * 0.75 ** (samples - differing)
        missed += share * chances[estimates < near_dedup.LEAST_ESTIMATE].sum()
        for _ in range(2):
            up, down = chances * (bits - places) / bits, chances * places / bits
            chances = np.append(0, up[:-1]) + np.append(down[1:], 0)
    assert missed < 1 / 150_000


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert bpe.encode_texts(none, bpe.read_ranks()).count() == 0
    assert line_dedup.drop_repeated_lines(none, line_dedup.build_index(none)).count() == 0
    assert near_dedup.near_duplicate_groups(none).count() == 0
    assert decontaminate.mark_passages(docs, items).where("size(hit_words) > 0").count() == 0
    assert pii.find_personal_data(none).count() == 0


def test_digest_has_no_effect_of_repeated_rows(docs):
    text = hashlib.sha256(LONG.encode()).hexdigest()
    twice = bpe.decode_ids(bpe.encode_texts(docs.union(docs), bpe.read_ranks(), 200, 40), bpe.read_ranks())
    assert sum(hashlib.sha256(bytes(r.decoded)).hexdigest() == text for r in twice.collect()) == 4
