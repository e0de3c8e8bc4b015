"""Token shards against the tokenizer's own ids and plain arrays."""

import io
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from plexus.llm import token_shards
from plexus.sources.tables import table_path

TEXTS = ["", None, " ", "Hello  world's\n\n end \t", "naïve café ½ ² ٣ 漢字かな 한국어", "a" * 3000, "\x1c\x85  \xa0x　 y\x00z",
         "it's I'LL 've''ll  <|endoftext|> 12345 6", "é \U0001f600‍\U0001f680 \U0001e900 ...!!", " \n \n", "the end"]


def own_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    made = Tokenizer.from_str(token_shards.read_tokenizer())
    made.encode_special_tokens = True
    return made


def test_encoder_equals_tokenizer(tokenizer):
    encode = token_shards.TextEncoder(token_shards.read_tokenizer())
    rng = np.random.default_rng(5)
    letters = list("ab' .,\n\t\r\x0b\x1c\x1f\x85\xa0é½²٣漢 　́᠎﻿-_0s")
    for text in [text or "" for text in TEXTS] + ["".join(rng.choice(letters, 40)) for _ in range(2000)]:
        assert encode(text).tolist() == own_ids(tokenizer, text), repr(text)


@pytest.mark.parametrize("size", [1, 7, token_shards.BLOCK_BITS, 2 * token_shards.BLOCK_BITS + 5])
def test_shard_equals_array(size):
    rng = np.random.default_rng(size)
    ids = np.minimum(rng.geometric(0.01, size), 700).astype(np.uint32)
    shard = token_shards.TokenShard(io.BytesIO(token_shards.pack_shard([4, 9], [ids[:size // 2], ids[size // 2:]])))
    assert (shard.ids() == ids).all() and shard.doc_ids.tolist() == [4, 9] and shard.ends.tolist() == [size // 2, size]
    for at in rng.integers(0, size, 20):
        assert shard[at] == ids[at]
    for token in (int(ids[0]), 3, 699, 5000):
        assert shard.positions(token).tolist() == np.flatnonzero(ids == token).tolist()
        start, end = sorted(rng.integers(0, size + 1, 2).tolist())
        assert shard.count(token, start, end) == np.count_nonzero(ids[start:end] == token)


def check(spark, docs, tokenizer):
    shards = token_shards.write_shards(docs, token_shards.read_tokenizer())
    found = {r.doc_id: (r.start, bytes(r.ids)) for r in token_shards.read_shards(shards).collect()}
    place = 0
    for doc_id, text in sorted(docs.select("doc_id", "text").collect()):
        ids = np.array([*own_ids(tokenizer, text), token_shards.END_ID], "<u4").tobytes()
        assert found.pop(doc_id) == (place, ids)
        place += len(ids) // 4
    assert not found
    return shards


def test_shards_of_odd_rows(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(token_shards, "SHARD_IDS", 50)
    rows = [(50 - i, text, "x") for i, text in enumerate(TEXTS)]
    shards = check(spark, spark.createDataFrame(rows, "doc_id long, text string, ids string"), tokenizer)
    places = [token_shards.open_shard(row.file).positions(own_ids(tokenizer, " end")[0]).size for row in shards.collect()]
    assert sum(places) == 2


def test_shards_of_no_rows_and_repeated_ids(spark):
    definition = token_shards.read_tokenizer()
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_shards.read_shards(token_shards.write_shards(none, definition)).count() == 0
    twice = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    rows = token_shards.read_shards(token_shards.write_shards(twice, definition)).collect()
    assert sorted((r.doc_id, r.start) for r in rows) == [(token_shards.NO_DOCUMENT, 0), (1, 2), (1, 4)]


def test_stored_ids_of_documents(spark, sf_small, tokenizer):
    rows = token_shards.stored_token_ids(spark, sf_small).orderBy("doc_id").collect()
    docs = spark.read.parquet(table_path(sf_small, "documents")).select("doc_id", "text").orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, text) in zip(rows, docs, strict=True):
        ids = [*own_ids(tokenizer, text), 0]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
