"""Exact top-k search by inner product over quantised vectors.

Vectors are dealt into shards, and each shard is held as a ball tree. No
vector in a ball can score above the query's product with the centre plus the
query's length times the radius, so balls are visited by that bound, and the
search ends once it falls below the score that a vector must beat.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.storage import saved
from pitchline.llm.vector_blocks import best_hits, search_blocks, top_of, usable

#: Products of doubles are exact whole numbers below this.
EXACT = 2.0**53
#: Highest score that a column of whole numbers can hold.
LONG = 2**63 - 1


def whole(values: np.ndarray) -> np.ndarray:
    """The same whole numbers as integers of any size."""
    return np.frompyfunc(int, 1, 1)(values)


def quantised(vector: Column, scale: int) -> Column:
    """Components as whole numbers: the floor of ``scale`` times the component as a double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


@dataclass
class BallTree:
    """Balls over the rows of ``points``, each split at the median until ``leaf_rows`` or fewer remain."""

    points: np.ndarray
    leaf_rows: int

    def __post_init__(self) -> None:
        self.rows: list[np.ndarray] = []
        self.children: list[tuple[int, int] | None] = []
        centres, radii = [], []
        waiting = [(np.arange(len(self.points)), None)]
        while waiting:
            rows, parent = waiting.pop()
            inside = self.points[rows]
            centre = inside.mean(axis=0)
            distances = np.linalg.norm(inside - centre, axis=1)
            number = len(self.rows)
            self.rows.append(rows)
            self.children.append(None)
            centres.append(centre)
            radii.append(distances.max())
            if parent is not None:
                self.children[parent] = (*(self.children[parent] or ()), number)
            if len(rows) > self.leaf_rows:
                far = inside[distances.argmax()]
                order = np.argsort(inside @ (far - centre), kind="stable")
                half = len(rows) // 2
                waiting += [(rows[order[:half]], number), (rows[order[half:]], number)]
        self.centres, self.radii = np.array(centres), np.array(radii)
        self.length = np.linalg.norm(self.points, axis=1).max()

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Highest inner product that a vector of each ball can have with each query, rounded up."""
        reach = np.linalg.norm(queries, axis=1)[:, None] * self.radii
        middle = queries @ self.centres.T
        return middle + reach + (np.abs(middle) + reach) * 1e-9 + 1e-6


def branch_and_bound(tree: BallTree, ids: np.ndarray, query: np.ndarray, own_id: int, bounds: list[float], least: int, k: int):
    """``(ids, scores)`` of up to ``k`` best vectors that score at least ``least``, the query's own id left out.

    Products of long vectors, which doubles would round, are taken over integers of any size.
    """
    best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
    rounded = tree.length * np.linalg.norm(query) >= EXACT
    waiting = [(-bounds[0], 0)]
    while waiting and -waiting[0][0] >= least:
        _, ball = heapq.heappop(waiting)
        if tree.children[ball]:
            for child in tree.children[ball]:
                heapq.heappush(waiting, (-bounds[child], child))
            continue
        rows = tree.rows[ball]
        if rounded:
            scores = np.clip(whole(tree.points[rows]) @ whole(query), -LONG, LONG).astype(np.int64)
        else:
            scores = tree.points[rows] @ query
        keep = np.flatnonzero((scores >= least) & (ids[rows] != own_id))
        if len(keep):
            found_ids, found = np.concatenate((best_ids, ids[rows[keep]])), np.concatenate((best, scores[keep].astype(np.int64)))
            top = top_of(found, found_ids, k)
            best_ids, best = found_ids[top], found[top]
            if len(best) == k:
                least = max(least, best[-1])
    return best_ids, best


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 5,
    scale: int = 256,
    shard_rows: int = 4096,
    query_rows: int = 4096,
    leaf_rows: int = 512,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest inner products with all other rows.

    Components are quantised first, so scores are whole numbers and ties go
    to the smaller id. Scores beyond 64 bits end at the highest or lowest such number. Rows whose vector is null or empty or holds
    null or non-finite components, or whose id is null, take no part. Rows that
    share an id count as one with the highest score of any, and a query never
    meets its own id or vectors of another length. With fewer than ``k``
    others, all are returned; an empty table gives an empty result.

    Queries first search one shard each. The k-th score found there is where
    the search of all shards starts, so most balls are never opened.
    """
    rows = saved(
        vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("vec_id"), quantised(F.col(vector_col), scale).alias("vector"), is_query.alias("is_query")
        )
    )
    shards = max(1, -(-rows.count() // shard_rows))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    stored = rows.select("vec_id", "vector", shard.alias("shard"))
    queries = rows.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), shard.alias("shard"))

    def search(stored: pd.DataFrame, asked: pd.DataFrame):
        ids, tree = stored["vec_id"].to_numpy(), BallTree(np.stack(stored["vector"].to_numpy()), leaf_rows)
        points = np.stack(asked["query"].to_numpy())
        least = asked["least"].to_numpy()
        bounds = tree.bounds(points)
        found = [
            (own_id, *branch_and_bound(tree, ids, query, own_id, bound.tolist(), floor, k))
            for own_id, query, bound, floor in zip(asked["query_id"].to_numpy(), points, bounds, least)
        ]
        return (
            np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
            np.concatenate([f[1] for f in found]),
            np.concatenate([f[2] for f in found]),
        )

    lowest = F.lit(-LONG)
    first = best_hits(search_blocks(stored, queries.withColumn("least", lowest), search, "long", 2 * shard_rows, query_rows), k)
    floors = saved(first.where(F.col("rank") == k).select("query_id", F.col("score").alias("floor")))
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard")
    asked = queries.drop("shard").join(floors, "query_id", "left").select("query_id", "query", F.coalesce("floor", lowest).alias("least"), everywhere)
    return best_hits(search_blocks(stored, asked, search, "long", 2 * shard_rows, query_rows), k)
