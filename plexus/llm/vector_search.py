"""Exact top-k search by inner product with a KD-tree for each shard of vectors.

Vectors are dealt to shards, and each shard builds a tree of median splits with
tight bounding boxes. A query walks a tree best box first, by the largest inner
product that any point of the box could have, and stops when no box can beat
its k-th best score. Every query first searches the shard it lives in; the
score it finds there is passed on as the bound for all others.

Null vectors and vectors with null or non-finite components take no part. A
query is compared with vectors of its own length only, and never with rows of
its own id. Ties go to the smaller id. Queries that share an id are one query, by
the smallest vector; other rows that share an id are separate neighbours.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plexus.llm.common import read

NEIGHBOURS = 10
SCALE = 1024
QUERY_STRIDE = 100
# Vectors of one tree, and queries that walk it in one task, about.
SHARD_ROWS, BLOCK_QUERIES = 8_192, 2_048
LEAF_ROWS = 128

FOUND = "query_id long, vec_id long, score long"


class KdTree:
    """Points in nodes: children, a range of rows, a bounding box and the smallest id."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.children, self.ranges, boxes = [], [], []
        order = np.argsort(ids, kind="stable")
        waiting = [(order, None)]
        rows = []
        while waiting:
            own, parent = waiting.pop()
            node, box = len(self.children), (points[own].min(0), points[own].max(0))
            self.children.append([])
            boxes.append((*box, ids[own].min()))
            if parent is not None:
                self.children[parent].append(node)
            spread = box[1] - box[0]
            if len(own) <= LEAF_ROWS or not spread.any():
                self.ranges.append((len(rows), len(rows) + len(own)))
                rows.extend(np.sort(own))
                continue
            self.ranges.append(None)
            middle = np.argsort(points[own, spread.argmax()], kind="stable")
            half = len(own) // 2
            waiting += [(own[middle[:half]], node), (own[middle[half:]], node)]
        self.ids, self.points = ids[rows], points[rows]
        self.low, self.high = (np.stack([box[i] for box in boxes]) for i in (0, 1))
        self.first_id = np.array([box[2] for box in boxes])

    def search(self, query: np.ndarray, own_id: int, k: int, bound: tuple[int, int] | None) -> list[tuple[int, int]]:
        """The k best (score, -id), without those that do not beat ``bound``."""
        highest = np.maximum(self.low * query, self.high * query).sum(1)
        best: list[tuple[int, int]] = []
        heap = [(-highest[0], 0)]
        while heap:
            reach, node = heapq.heappop(heap)
            limit = best[0] if len(best) == k else bound
            if bound is not None and limit is not None:
                limit = max(limit, bound)
            if limit is not None and -reach < limit[0]:
                break
            if limit is not None and (-reach, -self.first_id[node]) <= limit:
                continue
            if self.ranges[node] is None:
                for child in self.children[node]:
                    heapq.heappush(heap, (-highest[child], child))
                continue
            start, end = self.ranges[node]
            scores, ids = self.points[start:end] @ query, self.ids[start:end]
            use = ids != own_id
            if limit is not None:
                use &= scores >= limit[0]
            scores, ids = scores[use], ids[use]
            for i in np.lexsort((ids, -scores))[:k]:
                found = (int(scores[i]), -int(ids[i]))
                if limit is not None and found <= limit:
                    break
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        return best


def _search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Walk each shard's tree with the queries dealt to it.

    ``vectors`` has (dims, shard, block, id, vector), ``queries`` query_id, query and their bound instead.
    """
    def walk(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(points) and len(asked):
            tree = KdTree(points["id"].to_numpy(), np.stack(points["vector"].to_numpy()).astype(np.int64))
            for own, vector, score, other in zip(asked["query_id"], asked["query"], asked["bound_score"], asked["bound_id"]):
                bound = None if pd.isna(score) else (int(score), -int(other))
                rows += [(own, -other_id, found) for found, other_id in
                         tree.search(np.asarray(vector, np.int64), own, k, bound)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")

    keys = ["dims", "shard", "block"]
    return vectors.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(walk, FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score) for every query; both tables are (id, vector of integers)."""
    key, vector = queries.columns
    queries = queries.groupBy(key).agg(F.min(vector).alias(vector))
    shards = 1 + vectors.count() // SHARD_ROWS
    blocks = 1 + queries.count() // BLOCK_QUERIES

    def dealt(table: DataFrame) -> DataFrame:
        key, vector = table.columns
        return table.select(key, vector, F.size(vector).alias("dims"),
                            F.pmod(F.xxhash64(key), F.lit(shards)).cast("int").alias("shard"),
                            F.pmod(F.xxhash64(key, F.lit(1)), F.lit(blocks)).cast("int").alias("block"))

    copies = dealt(vectors.select("id", "vector")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = dealt(queries.select(F.col("id").alias("query_id"), F.col("vector").alias("query")))
    home = _best(_search(copies, asked.withColumns({
        "bound_score": F.lit(None).cast("long"), "bound_id": F.lit(None).cast("long")}), k), k)
    # The k-th score at home bounds the search elsewhere; fewer than k neighbours bound nothing.
    bounds = home.where(F.col("rank") == k).select(
        "query_id", F.col("score").alias("bound_score"), F.col("vec_id").alias("bound_id"))
    away = (asked.join(bounds, "query_id", "left").withColumnRenamed("shard", "home")
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home").drop("home"))
    return _best(home.select("query_id", "vec_id", "score").unionByName(_search(copies, away, k)), k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth embedding."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (read(spark, sf_dir, "embeddings", "vec_id", "embedding").where(finite & F.col("vec_id").isNotNull())
               .select(F.col("vec_id").alias("id"), scaled.alias("vector")))
    return top_inner_products(vectors, vectors.where(F.col("id") % QUERY_STRIDE == 0))
