"""Item recommendations: the unrated items that a factor model expects a user to like most.

A predicted rating is the product of a user's and an item's factors. Users are
dealt into groups and items into blocks of bounded size; each task multiplies
one group with one block and passes on each user's best items of the block.
Items that a user has rated come with the block they belong to and take no
part, so a user with very many ratings needs no longer ranking than others.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plexus.operators.topk import largest_in_rows

USERS_IN_GROUP = 20_000
ITEMS_IN_BLOCK = 50_000
# Predicted ratings held in memory at once.
CELLS = 4_000_000


def _factors(rows: pa.Table) -> np.ndarray:
    return rows["features"].combine_chunks().flatten().to_numpy().astype(float).reshape(len(rows), -1)


def _best_of_block(users: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """(user_id, item_id, predicted_rating): the ``k`` best unrated ``items`` of each of ``users``."""
    found = {"user_id": [np.zeros(0, np.int64)], "item_id": [np.zeros(0, np.int64)], "predicted_rating": [np.zeros(0)]}
    if len(users) and len(items):
        items = items.sort_by("item_id")
        item_ids, item_factors = items["item_id"].to_numpy(), _factors(items)
        step = max(1, CELLS // len(items))
        for start in range(0, len(users), step):
            part = users.slice(start, step)
            predicted = _factors(part) @ item_factors.T
            rated = part["rated"].combine_chunks()
            row = np.repeat(np.arange(len(part)), rated.value_lengths().to_numpy())
            predicted[row, np.searchsorted(item_ids, rated.flatten().to_numpy())] = -np.inf
            user, item = np.nonzero(largest_in_rows(predicted, k) & np.isfinite(predicted))
            found["user_id"].append(part["user_id"].to_numpy()[user])
            found["item_id"].append(item_ids[item])
            found["predicted_rating"].append(predicted[user, item])
    return pa.table({name: np.concatenate(parts) for name, parts in found.items()})


def recommend_items(model: ALSModel, train: DataFrame, k: int, users_in_group: int = USERS_IN_GROUP,
                    items_in_block: int = ITEMS_IN_BLOCK) -> DataFrame:
    """(user_id, rec_rank, item_id, predicted_rating): the ``k`` best items that each user has not rated.

    ``train`` holds the ratings that ``model`` was fitted on. Its users each get
    ``k`` rows, or fewer if fewer items are left; ties go to the smaller item_id.
    """
    groups = max(1, math.ceil(model.userFactors.count() / users_in_group))
    blocks = max(1, math.ceil(model.itemFactors.count() / items_in_block))

    def dealt(name: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(parts))

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))

    rated = (train.select("user_id", "item_id", dealt("item_id", blocks).alias("block"))
             .groupBy("user_id", "block").agg(F.collect_set("item_id").alias("rated")))
    users = (model.userFactors.select(F.col("id").cast("long").alias("user_id"), "features",
                                      every(blocks).alias("block"))
             .join(rated, ["user_id", "block"], "left")
             .select(dealt("user_id", groups).alias("group"), "block", "user_id", "features",
                     F.coalesce("rated", F.array().cast("array<long>")).alias("rated")))
    items = (model.itemFactors.select(F.col("id").cast("long").alias("item_id"), "features",
                                      every(groups).alias("group"))
             .withColumn("block", dealt("item_id", blocks)))
    best = (users.groupBy("group", "block").cogroup(items.groupBy("group", "block"))
            .applyInArrow(lambda left, right: _best_of_block(left, right, k),
                          "user_id long, item_id long, predicted_rating double"))
    order = Window.partitionBy("user_id").orderBy(F.desc("predicted_rating"), "item_id")
    return (best.withColumn("rec_rank", F.row_number().over(order)).where(F.col("rec_rank") <= k)
            .select("user_id", "rec_rank", "item_id", "predicted_rating"))
