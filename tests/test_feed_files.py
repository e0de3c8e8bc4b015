"""Loose saved-response files read as feed responses."""

import json
import os

from plexus.sources.feed import read_response_files, split_feed


def test_response_files(spark, scratch_dir):
    # Made-up search responses for the test; the last file is cut off.
    docs = [{"response": {"results": [
        {"id": "a1", "sectionName": "World", "webPublicationDate": "2020-01-02T03:04:05Z",
         "fields": {"headline": "H1", "bodyText": "one"}},
        {"id": "a2", "sectionName": "Sport", "fields": {"headline": "H2", "bodyText": "a||b"}}]}},
        {"response": {"status": "error"}}]
    for i, doc in enumerate(docs):
        with open(os.path.join(scratch_dir, f"r{i}.json"), "w", encoding="utf-8") as handle:
            json.dump(doc, handle)
    with open(os.path.join(scratch_dir, "r9.json"), "w", encoding="utf-8") as handle:
        handle.write('{"response": {"results": [')
    articles, quarantine = split_feed(read_response_files(spark, scratch_dir))
    rows = sorted((r.pos, r.article_id, r.section, r.headline, r.body) for r in articles.collect())
    assert rows == [(0, "a1", "World", "H1", "one"), (1, "a2", "Sport", "H2", "a||b")]
    assert quarantine.count() == 1
    stamp = [r.published_at for r in articles.collect() if r.article_id == "a1"][0]
    assert stamp is not None
