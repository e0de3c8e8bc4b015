"""Friend-graph jobs: mutual friends, top pairs, profiles and friend ages.

Every query function takes ``(spark, data_dir)``, reads the raw ``friend_lists``
and ``profiles`` tables from ``data_dir`` with explicit schemas and returns a
lazy DataFrame. The ``run_*`` functions are the batch jobs: they take input
and output paths, accept Parquet or the original text layouts, and write the
text reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.functions.lists import format_list
from plexus.operators import graph as G
from plexus.operators.recommend import recommend_friends
from plexus.sinks.reports import tab_line, text_field, write_report, write_table
from plexus.sources.tables import read_table
from plexus.sources.text_layouts import read_input, with_malformed_lines

AS_OF = dt.date(2023, 1, 1)
TOP_K = 10
YOUNGEST_K = 15
DETAIL_ROW = "struct<friend_id:bigint,first_name:string,city:string>"


def _lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.clean_friend_lists(read_table(spark, data_dir, "friend_lists"))


# ---------------------------------------------------------------- DataFrame-level

def mutual_friends_of(lists: DataFrame) -> DataFrame:
    pairs = G.friend_pairs(lists)
    return G.mutual_friend_lists(pairs, lists)


def mutual_counts_of(lists: DataFrame) -> DataFrame:
    pairs = G.friend_pairs(lists)
    return G.mutual_friend_counts(pairs, lists)


def top_mutual_pairs_of(lists: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top-k pairs by count, then common-friend lists for those k pairs only."""
    pairs = G.friend_pairs(lists)
    degrees = G.pair_degrees(pairs)
    ranked = G.rank_pairs(pairs, degrees)
    top = G.top_pairs(G.mutual_friend_counts(pairs, lists, ranked), k)
    top_ranked = ranked.join(F.broadcast(top.select("user_a", "user_b")),
                             ["user_a", "user_b"], "left_semi")
    lists_of_top = G.mutual_friend_lists(top.select("user_a", "user_b"), lists, top_ranked)
    return (top.join(lists_of_top, ["user_a", "user_b"])
            .select("user_a", "user_b", "n_mutual", "mutual")
            .orderBy(F.desc("n_mutual"), "user_a", "user_b"))


def requested_mutual_friends(lists: DataFrame, requested: DataFrame) -> DataFrame:
    """Common friends of requested ``(user_a, user_b)`` pairs, in either order.

    Ranks use degrees over the whole graph, so a requested pair walks the same
    (shorter) list it would walk in the full job.
    """
    pairs = G.friend_pairs(lists)
    wanted = G.select_pairs(pairs, requested)
    ranked = G.rank_pairs(wanted, G.pair_degrees(pairs))
    return G.mutual_friend_lists(wanted, lists, ranked)


def mutual_count_histogram_of(lists: DataFrame) -> DataFrame:
    return (mutual_counts_of(lists).groupBy("n_mutual")
            .agg(F.count("*").alias("n_pairs")))


# ---------------------------------------------------------------- queries

def clean_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean, sorted friend-id set per user."""
    return _lists(spark, data_dir)


def friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct friendships, smaller id first."""
    return G.friend_pairs(_lists(spark, data_dir))


def mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every friend pair with the ids both users list."""
    return mutual_friends_of(_lists(spark, data_dir))


def mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of common friends for every friend pair, sorted by pair."""
    return mutual_counts_of(_lists(spark, data_dir)).orderBy("user_a", "user_b")


def top_mutual_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pairs with most common friends, with the common friends."""
    return top_mutual_pairs_of(_lists(spark, data_dir))


def asymmetric_friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friendships listed by only one of the two users."""
    return G.asymmetric_pairs(_lists(spark, data_dir))


def friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct friends of every user."""
    return G.friend_counts(read_table(spark, data_dir, "friend_lists"))


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of friend triangles in the whole graph."""
    return G.triangle_count(G.friend_pairs(_lists(spark, data_dir)))


def friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """People each user may know: the ten non-friends with most common friends."""
    lists = _lists(spark, data_dir)
    return recommend_friends(lists, G.friend_pairs(lists), TOP_K)


def mutual_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many friend pairs have each number of common friends."""
    return mutual_count_histogram_of(_lists(spark, data_dir))


# ---------------------------------------------------------------- report layouts

def _pair_key(sep: str = ",") -> F.Column:
    return F.concat_ws(sep, F.col("user_a").cast("string"), F.col("user_b").cast("string"))


def mutual_friends_lines(df: DataFrame) -> DataFrame:
    """``a,b<TAB>id,id`` or ``a,b<TAB>No Mutual Friends``."""
    return df.select(tab_line(_pair_key(), format_list(F.col("mutual"), empty="No Mutual Friends"))
                     .alias("value"))


def mutual_counts_lines(df: DataFrame) -> DataFrame:
    """``a, b<TAB>count`` in pair order."""
    return df.select(tab_line(_pair_key(", "), F.col("n_mutual")).alias("value"))


def top_mutual_pairs_lines(df: DataFrame) -> DataFrame:
    """``a,b<TAB>count<TAB>id,id`` in rank order."""
    return df.select(tab_line(_pair_key(), F.col("n_mutual"), format_list(F.col("mutual")))
                     .alias("value"))


def mutual_details_lines(df: DataFrame) -> DataFrame:
    """``a,b<TAB>[name:city,name:city]``."""
    entry = lambda d: F.concat(text_field(d["first_name"]), F.lit(":"), text_field(d["city"]))
    return df.select(tab_line(_pair_key(), format_list(F.col("details"), open_="[", close="]",
                                                       item=entry)).alias("value"))


def top_pairs_with_profiles_lines(df: DataFrame) -> DataFrame:
    """``count<TAB>first<TAB>last<TAB>address<TAB>first<TAB>last<TAB>address``."""
    return df.select(tab_line(F.col("n_mutual"), F.col("a_first_name"), F.col("a_last_name"),
                              F.col("a_address"), F.col("b_first_name"), F.col("b_last_name"),
                              F.col("b_address")).alias("value"))


def lowest_mean_friend_age_lines(df: DataFrame) -> DataFrame:
    """``id,address,city,state<TAB>mean``."""
    key = F.concat_ws(",", *[text_field(F.col(c)) for c in ("user_id", "address", "city", "state")])
    return df.select(tab_line(key, F.col("mean_friend_age")).alias("value"))


# ---------------------------------------------------------------- batch jobs

def _input_lists(spark: SparkSession, friends_path: str) -> tuple[DataFrame, DataFrame]:
    lines = read_input(spark, friends_path, "friend_lists")
    return lines, G.clean_friend_lists(lines)


def run_clean_friend_lists(spark: SparkSession, friends_path: str, output: str) -> dict:
    """Write clean lists as Parquet plus a one-row cleaning report; return the report."""
    lines, lists = _input_lists(spark, friends_path)
    lists.write.parquet(f"{output}/lists")
    report = G.cleaning_report(lines)
    write_table(report, f"{output}/cleaning_report")
    return report.first().asDict()


def run_mutual_friends(spark: SparkSession, friends_path: str, output: str) -> None:
    _, lists = _input_lists(spark, friends_path)
    write_report(mutual_friends_lines(mutual_friends_of(lists)), output)


def run_mutual_friend_counts(spark: SparkSession, friends_path: str, output: str) -> None:
    _, lists = _input_lists(spark, friends_path)
    counts = mutual_counts_of(lists).orderBy("user_a", "user_b")
    write_report(mutual_counts_lines(counts), output)


def run_top_mutual_pairs(spark: SparkSession, friends_path: str, output: str,
                         k: int = TOP_K) -> None:
    _, lists = _input_lists(spark, friends_path)
    write_report(top_mutual_pairs_lines(top_mutual_pairs_of(lists, k)).coalesce(1), output)
