"""Approximate nearest neighbours by cosine, through balanced posting lists.

A bounded sample is halved again and again into groups of equal size, whose
centres name the posting lists. A graph over the centres finds the lists near
a vector. Vectors at a border are filed in every list that is nearly as close
as the closest; a query reads only the lists whose distance is within a ratio
of its nearest, and more of them while they hold too few rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.storage import saved
from pitchline.llm.vector_blocks import best_hits, search_blocks, top_of, usable

QUERIES_AT_ONCE = 256


def balanced_centres(sample: np.ndarray, n_lists: int) -> np.ndarray:
    """Unit centres of ``n_lists`` groups, made by halving the largest group along its longest direction."""
    groups = [(-len(sample), 0, sample)]
    for made in range(1, n_lists):
        _, _, rows = heapq.heappop(groups)
        middle = rows.mean(axis=0)
        direction = rows[((rows - middle) ** 2).sum(axis=1).argmax()] - middle
        for _ in range(4):
            along = rows @ direction
            upper = along > np.median(along)
            if upper.all() or not upper.any():
                break
            direction = rows[upper].mean(axis=0) - rows[~upper].mean(axis=0)
        order, half = np.argsort(rows @ direction, kind="stable"), len(rows) // 2
        heapq.heappush(groups, (-half, 2 * made - 1, rows[order[:half]]))
        heapq.heappush(groups, (half - len(rows), 2 * made, rows[order[half:]]))
    centres = np.stack([rows.mean(axis=0) for _, _, rows in groups])
    return centres / np.maximum(np.linalg.norm(centres, axis=1), 1e-12)[:, None]


@dataclass
class CentreGraph:
    """Each centre linked with the ``degree`` nearest ones."""

    centres: np.ndarray
    degree: int = 16
    #: Rows in each centre's list, once they are filed.
    sizes: np.ndarray | None = None

    def __post_init__(self) -> None:
        count = len(self.centres)
        self.links = np.stack([np.argsort(-(self.centres @ c), kind="stable")[1 : self.degree + 1] for c in self.centres])
        self.entries = np.unique(np.linspace(0, count - 1, min(count, self.degree)).astype(int))

    def near(self, point: np.ndarray, ratio: float, slack: float = 0.1, least_rows: int = 0) -> list[int]:
        """Centres within ``1 + ratio`` times the distance of the nearest, nearest first.

        The search follows links from the nearest centre seen so far and looks
        a little beyond the ratio (``slack``) to get past local minima. If the
        lists found hold fewer than ``least_rows`` rows, the nearest of all others follow.
        """
        found = self._near(point, ratio, slack)
        if least_rows and self.sizes[found].sum() < least_rows:
            order = np.argsort(-(self.centres @ point), kind="stable")
            order = np.concatenate((found, order[~np.isin(order, found)]))
            found = order[: np.searchsorted(np.cumsum(self.sizes[order]), least_rows) + 1].tolist()
        return found

    def _near(self, point: np.ndarray, ratio: float, slack: float) -> list[int]:
        seen: dict[int, float] = {}
        waiting: list[tuple[float, int]] = []
        nearest, new = np.inf, self.entries
        while True:
            distances = np.sqrt(np.maximum(0.0, 2 - 2 * (self.centres[new] @ point)))
            for distance, centre in zip(distances.tolist(), new.tolist() if isinstance(new, np.ndarray) else new):
                seen[centre] = distance
                heapq.heappush(waiting, (distance, centre))
            nearest = min(nearest, waiting[0][0]) if waiting else nearest
            new = []
            while waiting and not new:
                distance, centre = heapq.heappop(waiting)
                if distance > nearest * (1 + ratio + slack) + 1e-12:
                    waiting.clear()
                    break
                new = [other for other in self.links[centre].tolist() if other not in seen]
            if not new:
                within = nearest * (1 + ratio) + 1e-12
                return [centre for distance, centre in sorted((d, c) for c, d in seen.items()) if distance <= within]


def nearest_lists(graph: CentreGraph, vector: Column, ratio: float, at_most: int | None = None, least_rows: int = 0) -> Column:
    """Numbers of the posting lists near each vector."""

    @F.pandas_udf("array<int>")
    def of(vectors: pd.Series) -> pd.Series:
        return pd.Series([graph.near(v / np.linalg.norm(v), ratio, least_rows=least_rows)[:at_most] for v in vectors], dtype=object)

    return of(vector)


def cosine_search(k: int) -> Callable:
    """Search of one block: the ``k`` nearest others of each query, by exact cosine."""

    def search(stored: pd.DataFrame, asked: pd.DataFrame):
        ids, query_ids = stored["vec_id"].to_numpy(), asked["query_id"].to_numpy()
        held, wanted = np.stack(stored["vector"].to_numpy()), np.stack(asked["query"].to_numpy())
        lengths, query_lengths = np.linalg.norm(held, axis=1), np.linalg.norm(wanted, axis=1)
        found = []
        for at in range(0, len(wanted), QUERIES_AT_ONCE):
            block = slice(at, at + QUERIES_AT_ONCE)
            cosines = wanted[block] @ held.T / (query_lengths[block, None] * lengths)
            for own_id, scores in zip(query_ids[block], cosines):
                top = top_of(np.where(ids == own_id, -np.inf, scores), ids, k)
                top = top[ids[top] != own_id]
                found.append((np.full(len(top), own_id), ids[top], scores[top]))
        return tuple(map(np.concatenate, zip(*found)))

    return search


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 5,
    sample_rows: int = 65_536,
    list_rows: int = 800,
    max_lists: int = 16_384,
    border_ratio: float = 0.02,
    max_copies: int = 4,
    probe_ratio: float = 0.3,
    least_rows: int = 3200,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows found for each query, by cosine.

    Every row is indexed; only the centres are fitted on a sample of at most
    ``sample_rows`` rows, chosen by a hash of the id. There is one list for
    every ``list_rows`` rows, up to ``max_lists``. A vector is filed in up to
    ``max_copies`` lists. A query reads the lists within ``probe_ratio``, and
    more while they hold fewer than ``least_rows`` rows; one that still finds
    fewer than ``k`` others searches on, wider each time, until it has them.
    Scores are exact cosines of the original vectors in double precision; ties
    go to the smaller id.

    Rows whose vector is null, empty or zero or holds null or non-finite
    components, or whose id is null, take no part. Rows that share an id count
    as one with the best score of any, and a query never meets its own id.
    Vectors of different lengths never meet: each length is searched on its own.
    With fewer than ``k`` others of its length, all are returned; an empty table
    gives an empty result.
    """
    as_double = F.col(vector_col).cast("array<double>")
    rows = saved(
        vectors.where(usable(F.col(vector_col)) & F.exists(vector_col, lambda x: x != 0) & F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("vec_id"), as_double.alias("vector"), is_query.alias("is_query")
        )
    )
    # One value per vector length.
    widths = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("rows"), F.count_distinct("vec_id").alias("ids")).collect()
    found = best_hits(rows.limit(0).select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0.0).alias("score")), k)
    for width, count, ids in widths:
        own = rows.where(F.size("vector") == width)
        sample = own.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toPandas()
        points = np.stack(sample["vector"].to_numpy())
        points /= np.linalg.norm(points, axis=1)[:, None]
        graph = CentreGraph(balanced_centres(points, min(max_lists, len(points), -(-count // list_rows))))
        filed = F.explode(nearest_lists(graph, F.col("vector"), border_ratio, max_copies)).alias("shard")
        stored = saved(own.select("vec_id", "vector", filed))
        graph.sizes = np.zeros(len(graph.centres), np.int64)
        for shard, size in stored.groupBy("shard").count().collect():  # one value per list
            graph.sizes[shard] = size
        queries = own.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
        wanted, reached = min(k, ids - 1), least_rows
        while True:
            asked = queries.select("*", F.explode(nearest_lists(graph, F.col("query"), probe_ratio, least_rows=reached)).alias("shard"))
            hits = saved(best_hits(search_blocks(stored, asked, cosine_search(k), "double", 8192, 1024), k))
            full = hits.groupBy("query_id").count().where(F.col("count") >= wanted)
            found = found.unionByName(hits.join(full, "query_id", "left_semi"))
            if reached >= graph.sizes.sum() or not wanted:
                break
            queries = saved(queries.join(full, "query_id", "left_anti"))
            if queries.isEmpty():
                break
            reached *= 8
    return found
