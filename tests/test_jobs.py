"""Batch jobs on hand-made text inputs: readers, semantics and report layouts."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from plexus.__main__ import main as cli
from plexus.plans import graph as graph_jobs
from plexus.plans import news as news_jobs
from plexus.plans import reviews as review_jobs
from plexus.sinks.article_table import ArticleTable
from plexus.sources.feed import split_feed
from plexus.sources.tables import read_table

# Made-up adjacency lines: users 1-5 symmetric, 0 and 7 one-sided, 6 without
# friends, 99 without a line of its own.
ADJACENCY = "0\t1,2\n1\t4,3,2\n2\t1,3,4\n3\t1,2\n4\t1,2,5\n5\t4\n6\t\n7\t1,2\n8\t99\n"

# Made-up profiles; the last line is malformed.
PROFILES = """1,Ann,Ash,1 Oak St,Austin,Texas,73301,US,ann1,2/28/1990
2,Bo,Birch,2 Elm St,Boise,Idaho,83701,US,bo2,3/1/1990
3,Cy,Cedar,3 Fir St,Camden,Maine,04843,US,cy3,2/29/1996
4,Di,Dale,4 Yew St,Dover,Ohio,44622,US,di4,12/31/1978
5,Ed,Elder,5 Bay St,Eugene,Oregon,97401,US,ed5,1/1/2000
6,Flo,Fern,6 Ivy St,Fargo,North Dakota,58102,US,flo6,6/15/1985
8,Hal,Holly,8 Gum St,Hilo,Hawaii,96720,US,hal8,7/4/1970
9,too,short
"""

# Made-up businesses (b3 twice, b4 with a colon and no categories) and reviews.
BUSINESSES = """b1::1 Hill RdIthaca, NY 14850::List(Colleges & Universities, Education)
b2::2 Lake StTroy, NY 12180::List(Tires)
b3::3 Sun AvePalo Alto, CA 94301::List(Colleges & Universities)
b3::3 Sun AvePalo Alto, CA 94301::List(Colleges & Universities)
b4::Unit: 4 Elm StTroy, NY 12180::List()
"""
REVIEWS = "r1::u1::b1::4.0\nr2::u2::b1::5.0\nr3::u1::b2::5.0\nr4::u3::b3::2.0\nr5::u2::b4::5.0\nr6::u3::b9::1.0\n"


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


def _lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as handle:
            out.extend(handle.read().splitlines())
    return out


@pytest.fixture()
def graph_files(scratch_dir):
    return (_write(scratch_dir, "adjacency.txt", ADJACENCY),
            _write(scratch_dir, "users.txt", PROFILES), scratch_dir)


def test_mutual_friends_report(spark, graph_files):
    adjacency, _, out = graph_files
    graph_jobs.run_mutual_friends(spark, adjacency, f"{out}/q1")
    assert sorted(_lines(f"{out}/q1")) == sorted([
        "0,1\t2", "0,2\t1", "1,2\t3,4", "1,3\t2", "1,4\t2", "1,7\t2", "2,3\t1", "2,4\t1",
        "2,7\t1", "4,5\tNo Mutual Friends", "8,99\tNo Mutual Friends"])


def test_count_and_top_reports(spark, graph_files):
    adjacency, _, out = graph_files
    graph_jobs.run_mutual_friend_counts(spark, adjacency, f"{out}/q2")
    lines = _lines(f"{out}/q2")
    assert lines[0] == "0, 1\t1" and lines[2] == "1, 2\t2" and len(lines) == 11
    graph_jobs.run_top_mutual_pairs(spark, adjacency, f"{out}/q3", k=3)
    assert _lines(f"{out}/q3") == ["1,2\t2\t3,4", "0,1\t1\t2", "0,2\t1\t1"]


def test_cleaning_report(spark, scratch_dir):
    # Made-up adjacency lines with junk tokens, a self id and a repeated user.
    path = _write(scratch_dir, "adj.txt", "1\t2, 3,x4,,1,2\n1\t5\n2\t\n3\t7a\n")
    report = graph_jobs.run_clean_friend_lists(spark, path, f"{scratch_dir}/clean")
    assert report == {"n_lines": 4, "n_users": 3, "n_merged_lines": 1,
                      "n_ignored_tokens": 3, "n_self_ids": 1}
    lists = {r.user_id: r.friends for r in spark.read.parquet(f"{scratch_dir}/clean/lists").collect()}
    assert lists == {1: [2, 3, 5], 2: [], 3: []}


def test_review_reports(spark, scratch_dir):
    biz = _write(scratch_dir, "business.txt", BUSINESSES)
    rev = _write(scratch_dir, "reviews.txt", REVIEWS)
    review_jobs.run_ratings_in_category(spark, rev, biz, f"{scratch_dir}/q7")
    assert sorted(_lines(f"{scratch_dir}/q7")) == ["u1\t4.0", "u2\t5.0", "u3\t2.0", "u3\t2.0"]
    review_jobs.run_top_rated_in_state(spark, rev, biz, f"{scratch_dir}/q8")
    assert _lines(f"{scratch_dir}/q8") == [
        "b2\t2 Lake StTroy, NY 12180\t['Tires']\t5.0",
        "b4\tUnit: 4 Elm StTroy, NY 12180\t[]\t5.0",
        "b1\t1 Hill RdIthaca, NY 14850\t['Colleges & Universities', 'Education']\t4.5"]


def test_cli_runs_a_job(spark, graph_files):
    adjacency, _, out = graph_files
    assert cli(["mutual-friends", adjacency, f"{out}/cli"]) == 0
    assert len(_lines(f"{out}/cli")) == 11


def test_article_table_laws(spark, sf_mid, scratch_dir):
    responses = read_table(spark, sf_mid, "feed_responses")
    articles, _ = split_feed(responses)
    all_at_once = ArticleTable(spark, f"{scratch_dir}/a", buckets=8)
    all_at_once.merge(articles)
    one_by_one = ArticleTable(spark, f"{scratch_dir}/b", buckets=8)
    for row in responses.select("response_id").orderBy("fetched_at").collect():
        one_by_one.merge(articles.where(F.col("response_id") == row.response_id))
    one_by_one.merge(articles.where(F.col("response_id") == row.response_id))
    cols = ["article_id", "section", "headline", "body", "published_at", "response_id"]
    first = sorted(tuple(r) for r in all_at_once.read().select(*cols).collect())
    second = sorted(tuple(r) for r in one_by_one.read().select(*cols).collect())
    assert first == second
    assert len(first) == articles.where("article_id is not null").select("article_id").distinct().count()
    assert news_jobs.merge_feed_articles(spark, sf_mid).count() == len(first)


def test_validation_jobs_write_quarantines(spark, sf_mid, odd_dir, scratch_dir):
    assert cli(["validate-ratings", os.path.join(odd_dir, "ratings.parquet"), f"{scratch_dir}/r"]) == 0
    reasons = {r.reason for r in spark.read.parquet(f"{scratch_dir}/r/quarantine").collect()}
    assert reasons and reasons <= {"missing rating", "rating not 1-5", "user id out of range",
                                   "item id out of range"}
    assert cli(["validate-images", os.path.join(odd_dir, "images.parquet"), f"{scratch_dir}/i"]) == 0
    assert cli(["clean-profiles", os.path.join(odd_dir, "profiles.parquet"), f"{scratch_dir}/p"]) == 0
    assert cli(["decode-messages", os.path.join(sf_mid, "messages.parquet"), f"{scratch_dir}/m"]) == 0
    decoded = spark.read.parquet(f"{scratch_dir}/m/decoded").count()
    rejected = spark.read.parquet(f"{scratch_dir}/m/quarantine").count()
    assert decoded + rejected == read_table(spark, sf_mid, "messages").count()
    assert cli(["merge-feed", os.path.join(sf_mid, "feed_responses.parquet"), f"{scratch_dir}/t"]) == 0
    assert cli(["merge-feed", os.path.join(sf_mid, "feed_responses.parquet"), f"{scratch_dir}/t"]) == 0
    table = ArticleTable(spark, f"{scratch_dir}/t").read()
    assert table.count() == news_jobs.merge_feed_articles(spark, sf_mid).count()
