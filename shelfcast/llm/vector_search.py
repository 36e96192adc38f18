"""Exact search for the largest inner products with ball trees.

The vectors are dealt into shards, and each shard builds a ball tree.  No vector
in a ball can score above ``q . centre + |q| * radius``, so a block of queries
walks the tree by branch and bound: each query enters the child with the higher
bound first and skips every ball whose bound is below its current k-th score.
Queries first search the shard they belong to; the k-th score found there is
shared with all other shards, which then skip most of their balls.

Defined results: vectors that are null or hold a null, NaN or infinite component
take no part; shorter vectors count as padded with zeros; equal scores go to the
smaller id; rows repeated in full count once; an empty table gives an empty
result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.text import read_table

SHARD = 8192  # vectors of a shard, about
BLOCK = 4096  # queries of a block, about
LEAF = 64
LOWEST = -(1 << 62)


class BallTree:
    """Integer vectors in nested balls; ids must be sorted, so places break ties."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors.astype(np.float64)  # exact for the integers that occur
        self.order = np.arange(len(vectors))
        self.root = self._ball(0, len(vectors))

    def _ball(self, start: int, end: int) -> tuple:
        rows = self.vectors[self.order[start:end]]
        centre = rows.mean(axis=0)
        away = np.linalg.norm(rows - centre, axis=1)
        children = ()
        if end - start > LEAF:
            far = rows[away.argmax()]
            other = rows[np.linalg.norm(rows - far, axis=1).argmax()]
            middle = (end - start) // 2
            self.order[start:end] = self.order[start:end][np.argpartition(rows @ (far - other), middle)]
            children = (self._ball(start, start + middle), self._ball(start + middle, end))
        return centre, away.max() * (1 + 1e-9) + 1e-6, start, end, children

    def search(self, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> np.ndarray:
        """Per query the best ``score * size + tie``, descending; ``own`` is the place of the query itself or -1."""
        size = 1 << max(1, int(len(self.order)).bit_length())
        best = np.full((len(queries), k), LOWEST, np.int64)
        queries = queries.astype(np.float64)
        norms = np.linalg.norm(queries, axis=1)

        def bound(ball: tuple, who: np.ndarray) -> np.ndarray:
            return queries[who] @ ball[0] + norms[who] * ball[1] + 1e-6

        def visit(ball: tuple, who: np.ndarray) -> None:
            kth = np.maximum(best[who, -1] // size, floor[who])
            who = who[bound(ball, who) >= kth]
            if not len(who):
                return
            _, _, start, end, children = ball
            if children:
                left = bound(children[0], who) >= bound(children[1], who)
                for first, then, group in ((*children, who[left]), (*children[::-1], who[~left])):
                    if len(group):
                        visit(first, group)
                        visit(then, group)
                return
            places = self.order[start:end]
            scores = np.rint(queries[who] @ self.vectors[places].T).astype(np.int64)
            keys = scores * size + (size - 1 - places)
            keys[places == own[who, None]] = LOWEST
            merged = np.concatenate([best[who], keys], axis=1)
            best[who] = -np.sort(-merged, axis=1)[:, :k]

        visit(self.root, np.arange(len(queries)))
        return best


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` of the ``k`` best rows of ``vectors`` for each of ``queries``.

    Both hold ``(vec_id, v)`` with integer components; a query never finds the
    row of its own id.
    """
    count = vectors.count()
    shards = max(1, math.ceil(count / SHARD))
    blocks = max(1, math.ceil(queries.count() / BLOCK))
    place = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = vectors.withColumn("shard", place(shards, 1)).select("*", every(blocks).alias("block"))
    asked = queries.select(
        F.col("vec_id").alias("query_id"), F.col("v").alias("q"), place(shards, 1).alias("home"), place(blocks, 2).alias("block")
    )

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        rows = rows.sort_values("vec_id")
        ids, who = rows.vec_id.to_numpy(), asked.query_id.to_numpy()
        width = max(rows.v.map(len).max(), asked.q.map(len).max(), 1)
        at = np.minimum(np.searchsorted(ids, who), len(ids) - 1)
        own = np.where(ids[at] == who, at, -1)
        best = BallTree(_matrix(rows.v, width)).search(_matrix(asked.q, width), own, asked.floor.to_numpy(), k)
        size = 1 << max(1, len(ids).bit_length())
        found = (best > LOWEST) & (best // size >= asked.floor.to_numpy()[:, None])
        query, _ = np.nonzero(found)
        keys = best[found]
        return pd.DataFrame({"query_id": who[query], "vec_id": ids[size - 1 - keys % size], "score": keys // size})

    def over(asked: DataFrame) -> DataFrame:
        keys = ["shard", "block"]
        return rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")

    at_home = over(asked.withColumn("shard", F.col("home")).withColumn("floor", F.lit(LOWEST))).checkpoint()
    kth = at_home.groupBy("query_id").agg(F.count(F.lit(1)).alias("c"), F.min("score").alias("least"))
    floors = kth.select("query_id", F.when(F.col("c") >= k, F.col("least")).otherwise(LOWEST).alias("floor"))
    elsewhere = asked.join(floors, "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(LOWEST)))
    elsewhere = over(elsewhere.select("*", every(shards).alias("shard")).filter("shard <> home"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        at_home.union(elsewhere)
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, root: str, every: int = 20, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` nearest embeddings of every ``every``-th one, by inner product of whole-number components."""
    x = F.col("embedding")
    unusable = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    vectors = (
        read_table(spark, root, "embeddings")
        .filter(x.isNotNull() & F.col("vec_id").isNotNull())
        .filter(~unusable)
        .select("vec_id", F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("v"))
        .distinct()
        .checkpoint()
    )
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % every == 0), k)
