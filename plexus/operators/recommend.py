"""Friend recommendations: the non-friends with whom a user shares most friends.

Two users share a friend if both list it, so counting shared friends means
pairing the users who list the same id. That is fine for ordinary ids, but an id
listed by a large part of all users (a hub) would pair them all with each other.

The few most listed ids are therefore never paired. Each user instead gets one
bit for each hub on its list, and the bits common to two users count as shared
friends. Users who share only hubs with somebody still have to be found: users
with equal bits form a class, of which there are few, and each class has one
ranking of all other users, by shared hubs and id. A user with d friends needs
no more than its first k + d + 1 places, as at most d + 1 of them are the user
or a friend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plexus.operators.graph import listed_entries, pair_degrees

# Bits of a user's hubs, at most, and how many users list a hub at least.
HUBS = 8
HUB_LISTERS = 500


def _with_hub_bits(lists: DataFrame, hubs: list[int]) -> DataFrame:
    """``lists`` with ``hubs``: the hubs on each user's list, one bit each."""
    bits = F.lit(0)
    for place, hub in enumerate(hubs):
        bits = bits + F.when(F.array_contains("friends", F.lit(hub)), 1 << place).otherwise(0)
    return lists.withColumn("hubs", bits)


def _through_ordinary_friends(entries: DataFrame, hubs: list[int], friends: DataFrame) -> DataFrame:
    """(user_id, candidate_id, n_mutual) of non-friends who share a friend that is no hub, each pair in both directions.

    ``entries`` bring their user's hub bits along, and friends are left out
    while a pair is still one row: counts, hubs and friends take one shuffle.
    """
    ordinary = entries.where(~F.col("friend_id").isin(hubs)) if hubs else entries
    shared_hubs = F.bit_count(F.col("hubs_a").bitwiseAND(F.col("hubs_b")))
    counted = (ordinary.select("friend_id", F.col("user_id").alias("a"), F.col("hubs").alias("hubs_a"))
               .join(ordinary.select("friend_id", F.col("user_id").alias("b"), F.col("hubs").alias("hubs_b")), "friend_id")
               .where("a < b").groupBy("a", "b").agg((F.count("*") + F.max(shared_hubs)).alias("n_mutual"))
               .join(friends.toDF("a", "b"), ["a", "b"], "left_anti"))
    ways = F.array(F.struct(F.col("a").alias("user_id"), F.col("b").alias("candidate_id")),
                   F.struct(F.col("b").alias("user_id"), F.col("a").alias("candidate_id")))
    return counted.select(F.explode(ways).alias("way"), "n_mutual").select("way.*", "n_mutual")


def _through_hubs(bits: DataFrame, degrees: DataFrame, k: int) -> DataFrame:
    """(user_id, candidate_id, n_mutual): enough of the users who share most hubs with each user."""
    # Places that a user needs, rounded up to a power of two so that users can share a ranking.
    needed = F.pow(F.lit(2.0), F.ceil(F.log2(F.coalesce("n_friends", F.lit(0)) + k + 1))).cast("long")
    users = (bits.where("hubs > 0").join(degrees, "user_id", "left")
             .select("user_id", "hubs", needed.alias("places")))

    def by_bit(classes: DataFrame) -> DataFrame:
        return classes.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(HUBS - 1)))).where(
            F.expr("shiftright(hubs, bit) & 1 = 1"))

    met = (by_bit(users.select("hubs", "places").distinct())
           .join(by_bit(users.select("hubs").distinct()).toDF("other", "bit"), "bit").drop("bit").distinct())
    members = users.select(F.col("hubs").alias("other"), F.col("user_id").alias("candidate_id")).withColumn(
        "place", F.row_number().over(Window.partitionBy("other").orderBy("candidate_id")))
    order = Window.partitionBy("hubs", "places").orderBy(F.desc("n_mutual"), "candidate_id")
    rankings = (members.join(F.broadcast(met), "other").where("place <= places")
                .select("hubs", "places", "candidate_id",
                        F.bit_count(F.col("hubs").bitwiseAND(F.col("other"))).cast("long").alias("n_mutual"))
                .withColumn("rank", F.row_number().over(order)).where("rank <= places"))
    return (users.join(rankings, ["hubs", "places"]).where("user_id <> candidate_id")
            .select("user_id", "candidate_id", "n_mutual"))


def recommend_friends(lists: DataFrame, pairs: DataFrame, k: int, hub_listers: int = HUB_LISTERS) -> DataFrame:
    """(user_id, rec_rank, candidate_id, n_mutual): each user's k best non-friends by shared friends.

    ``lists`` are cleaned friend lists and ``pairs`` the friend pairs of them.
    Ties go to the smaller id; users who share no friend with a non-friend have
    no row.
    """
    entries = listed_entries(lists)
    hubs = [row.friend_id for row in entries.groupBy("friend_id").count().where(F.col("count") >= hub_listers)
            .orderBy(F.desc("count"), "friend_id").limit(HUBS).collect()]
    marked = _with_hub_bits(lists, hubs)
    order = Window.partitionBy("user_id").orderBy(F.desc("n_mutual"), "candidate_id")

    def best(found: DataFrame) -> DataFrame:
        return found.withColumn("rec_rank", F.row_number().over(order)).where(F.col("rec_rank") <= k)

    found = best(_through_ordinary_friends(listed_entries(marked, "hubs"), hubs, pairs))
    if hubs:
        friends = pairs.toDF("user_id", "candidate_id").unionByName(pairs.toDF("candidate_id", "user_id"))
        through_hubs = _through_hubs(marked.select("user_id", "hubs"), pair_degrees(pairs), k)
        # Those found both ways have their full count only in the first. Whoever is not
        # among the best there has k better ones, so a lower count doesn't bring them back.
        found = best(found.drop("rec_rank")
                     .unionByName(through_hubs.join(friends, ["user_id", "candidate_id"], "left_anti"))
                     .groupBy("user_id", "candidate_id").agg(F.max("n_mutual").alias("n_mutual")))
    return found.select("user_id", "rec_rank", "candidate_id", F.col("n_mutual").cast("int").alias("n_mutual"))
