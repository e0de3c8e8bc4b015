"""Friend-graph operators: clean lists, pairs, common friends, triangles.

Design notes for large graphs
-----------------------------
A user's cleaned friend list is a set of ids. A *friend pair* ``(user_a <
user_b)`` exists when either user lists the other, and the pair's common
friends are the ids found in both users' lists as written.

The textbook plan attaches both users' whole lists to every pair and
intersects them. Its cost is the sum of squared degrees: a hub listed by 7% of
all users copies its list once per pair. Here every pair instead walks only the
list of its *lower-ranked* endpoint, ranked by ``(degree, id)``, and probes the
other endpoint's entries with an equi-join on ``(user, friend)``. Work is the
sum over pairs of the smaller degree (at most ``O(m^1.5)`` for ``m`` pairs),
and the number of pairs that walk any one user's list is bounded by
``sqrt(2m)``, so no hub turns into a hot partition on the walk. Joins against
per-user tables (degrees, profiles) keep the skewed side on the left, where
adaptive execution can split a hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.functions.ids import is_junk_token, token_id

LIST_COLUMNS = ["user_id", "friends"]


def _line_tokens(lines: DataFrame) -> DataFrame:
    """One row per comma token of every line: ``(user_id, token, friend_id)``."""
    return (lines
            .select("user_id", F.explode_outer(F.split(F.col("friends"), ",")).alias("token"))
            .withColumn("friend_id", token_id(F.col("token"))))


def clean_friend_lists(lines: DataFrame) -> DataFrame:
    """Raw ``(user_id, friends text)`` lines to one sorted id set per user.

    All lines of a user are merged; tokens that are not integers after trimming
    are ignored; the user's own id and repeats are dropped. A null or empty
    list gives an empty array. The result does not depend on line order.

    ``collect_set`` aggregates partially on the map side, so a user spread
    over many lines is deduplicated before the shuffle.
    """
    tokens = _line_tokens(lines)
    kept = F.when(F.col("friend_id") != F.col("user_id"), F.col("friend_id"))
    return (tokens.groupBy("user_id")
            .agg(F.array_sort(F.collect_set(kept)).alias("friends")))


def cleaning_report(lines: DataFrame) -> DataFrame:
    """Counts that explain what cleaning changed, as one row.

    ``n_lines`` input lines; ``n_users`` distinct users; ``n_merged_lines``
    lines folded into another line of the same user; ``n_ignored_tokens``
    tokens of non-empty lists that hold no id; ``n_self_ids`` tokens naming the
    user itself. One pass over the lines, no per-user shuffle.
    """
    tokens = F.split(F.col("friends"), ",")
    listed = F.col("friends").isNotNull() & (F.col("friends") != "")
    n_junk = F.when(listed, F.size(F.filter(tokens, lambda t: is_junk_token(t)))).otherwise(0)
    n_self = F.when(listed, F.size(F.filter(tokens, lambda t: token_id(t) == F.col("user_id"))))
    stats = lines.agg(F.count("*").alias("n_lines"),
                      F.count_distinct("user_id").alias("n_users"),
                      F.sum(n_junk).alias("n_ignored"),
                      F.sum(F.coalesce(n_self, F.lit(0))).alias("n_self"))
    return stats.select(
        "n_lines", "n_users",
        (F.col("n_lines") - F.col("n_users")).alias("n_merged_lines"),
        F.coalesce(F.col("n_ignored"), F.lit(0)).cast("bigint").alias("n_ignored_tokens"),
        F.coalesce(F.col("n_self"), F.lit(0)).cast("bigint").alias("n_self_ids"))


def listed_entries(lists: DataFrame, *others: str) -> DataFrame:
    """``(user_id, friend_id)``: one row per id in a user's cleaned list, with the columns ``others`` of ``lists``."""
    return lists.select("user_id", F.explode("friends").alias("friend_id"), *others)


def friend_pairs(lists: DataFrame) -> DataFrame:
    """Distinct unordered friend pairs, smaller id first: ``(user_a, user_b)``."""
    entries = listed_entries(lists)
    return (entries
            .select(F.least("user_id", "friend_id").alias("user_a"),
                    F.greatest("user_id", "friend_id").alias("user_b"))
            .distinct())


def pair_degrees(pairs: DataFrame) -> DataFrame:
    """``(user_id, n_friends)`` for every user in at least one pair."""
    ends = pairs.select(F.explode(F.array("user_a", "user_b")).alias("user_id"))
    return ends.groupBy("user_id").agg(F.count("*").alias("n_friends"))


def friend_counts(lines: DataFrame, lists: DataFrame | None = None) -> DataFrame:
    """Distinct friends of every user with a line or a pair (0 if none)."""
    lists = lists if lists is not None else clean_friend_lists(lines)
    pairs = friend_pairs(lists)
    ends = pairs.select(F.explode(F.array("user_a", "user_b")).alias("user_id"),
                        F.lit(1).alias("one"))
    line_users = lines.select("user_id", F.lit(0).alias("one"))
    return (ends.unionByName(line_users)
            .groupBy("user_id")
            .agg(F.sum("one").cast("bigint").alias("n_friends")))


def rank_pairs(pairs: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """Adds ``low``/``high``: the pair's endpoints ordered by ``(degree, id)``."""
    degrees = degrees if degrees is not None else pair_degrees(pairs)
    deg_a = degrees.select(F.col("user_id").alias("user_a"), F.col("n_friends").alias("deg_a"))
    deg_b = degrees.select(F.col("user_id").alias("user_b"), F.col("n_friends").alias("deg_b"))
    a_low = F.col("deg_a") <= F.col("deg_b")  # user_a < user_b breaks degree ties
    return (pairs.join(deg_a, "user_a").join(deg_b, "user_b")
            .select("user_a", "user_b",
                    F.when(a_low, F.col("user_a")).otherwise(F.col("user_b")).alias("low"),
                    F.when(a_low, F.col("user_b")).otherwise(F.col("user_a")).alias("high")))


def common_friend_rows(pairs: DataFrame, lists: DataFrame,
                       ranked: DataFrame | None = None) -> DataFrame:
    """``(user_a, user_b, friend_id)`` for every id listed by both users of a pair.

    ``pairs`` may be any set of ordered pairs (all friend pairs, or a requested
    subset). Walks the lower-ranked endpoint's list and keeps ids that the other
    endpoint also lists.
    """
    ranked = ranked if ranked is not None else rank_pairs(pairs)
    low_lists = lists.select(F.col("user_id").alias("low"), F.col("friends").alias("low_friends"))
    candidates = (ranked.join(low_lists, "low")
                  .select("user_a", "user_b", "high",
                          F.explode("low_friends").alias("friend_id"))
                  .where(F.col("friend_id") != F.col("high")))
    high_entries = listed_entries(lists).withColumnRenamed("user_id", "high")
    return (candidates.join(high_entries, ["high", "friend_id"], "left_semi")
            .select("user_a", "user_b", "friend_id"))


def _with_every_pair(pairs: DataFrame, common: DataFrame) -> DataFrame:
    """Common rows plus one null-friend row per pair, so pairs with none survive."""
    placeholders = pairs.select("user_a", "user_b",
                                F.lit(None).cast("bigint").alias("friend_id"))
    return placeholders.unionByName(common)


def mutual_friend_lists(pairs: DataFrame, lists: DataFrame,
                        ranked: DataFrame | None = None) -> DataFrame:
    """``(user_a, user_b, mutual)``: shared ids ascending, empty if none."""
    rows = _with_every_pair(pairs, common_friend_rows(pairs, lists, ranked))
    return (rows.groupBy("user_a", "user_b")
            .agg(F.array_sort(F.collect_list("friend_id")).alias("mutual")))


def mutual_friend_counts(pairs: DataFrame, lists: DataFrame,
                         ranked: DataFrame | None = None) -> DataFrame:
    """``(user_a, user_b, n_mutual)``: number of shared ids, zeros included."""
    rows = _with_every_pair(pairs, common_friend_rows(pairs, lists, ranked))
    return (rows.groupBy("user_a", "user_b")
            .agg(F.count("friend_id").cast("int").alias("n_mutual")))


def top_pairs(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` pairs with most common friends; ties by ``user_a``, ``user_b``.

    Planned as a per-partition top-k followed by a merge of ``k`` rows per
    partition, so no global sort of all pairs happens.
    """
    return counts.orderBy(F.desc("n_mutual"), "user_a", "user_b").limit(k)


def select_pairs(pairs: DataFrame, requested: DataFrame) -> DataFrame:
    """Friend pairs among ``requested`` ``(user_a, user_b)`` ids given in either order."""
    wanted = (requested
              .select(F.least("user_a", "user_b").alias("user_a"),
                      F.greatest("user_a", "user_b").alias("user_b"))
              .where(F.col("user_a") != F.col("user_b"))
              .distinct())
    return pairs.join(wanted, ["user_a", "user_b"], "left_semi")


def asymmetric_pairs(lists: DataFrame) -> DataFrame:
    """Pairs listed by exactly one side: ``(user_a, user_b, listed_by)``."""
    entries = listed_entries(lists)
    return (entries
            .select(F.least("user_id", "friend_id").alias("user_a"),
                    F.greatest("user_id", "friend_id").alias("user_b"),
                    F.col("user_id").alias("lister"))
            .groupBy("user_a", "user_b")
            .agg(F.count("*").alias("n_sides"), F.min("lister").alias("listed_by"))
            .where(F.col("n_sides") == 1)
            .select("user_a", "user_b", "listed_by"))


def triangle_count(pairs: DataFrame) -> DataFrame:
    """One row ``n_triangles``: sets of three users who are pairwise friends.

    Edges are oriented from the lower to the higher ``(degree, id)`` rank. A
    triangle ``x < y < z`` is found once, on edge ``x -> y`` with ``z`` among
    ``x``'s out-neighbours and ``y -> z`` an edge. Out-lists hold at most
    ``sqrt(2m)`` ids, also for hubs, so the candidate rows stay ``O(m^1.5)``.
    """
    oriented = rank_pairs(pairs).select("low", "high")
    out_lists = oriented.groupBy("low").agg(F.collect_list("high").alias("outs"))
    candidates = (oriented.join(out_lists, "low")
                  .select(F.col("high").alias("mid"), F.explode("outs").alias("top"))
                  .where(F.col("top") != F.col("mid")))
    closing = oriented.select(F.col("low").alias("mid"), F.col("high").alias("top"))
    closed = candidates.join(closing, ["mid", "top"], "left_semi")
    return closed.agg(F.count("*").cast("bigint").alias("n_triangles"))
