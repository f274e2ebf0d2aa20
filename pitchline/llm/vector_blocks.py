"""Compare query vectors with stored vectors in blocks that fit a task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HIT_TYPE = "query_id long, vec_id long, score {}"


def usable(vector: Column) -> Column:
    """True for vectors that aren't null or empty and hold neither null nor non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & (F.size(vector) > 0), F.lit(False))


def search_blocks(
    vectors: DataFrame,
    queries: DataFrame,
    search: Callable[[pd.DataFrame, pd.DataFrame], tuple[np.ndarray, np.ndarray, np.ndarray]],
    score_type: str,
    vector_rows: int,
    query_rows: int,
) -> DataFrame:
    """``(query_id, vec_id, score)`` that ``search`` finds for every pair of blocks with equal ``shard``.

    ``vectors`` has ``vec_id`` and ``vector``, ``queries`` has ``query_id`` and
    ``query``, and both have the ``shard`` in which they meet. A
    shard of any size is cut into blocks of about ``vector_rows`` and
    ``query_rows`` rows, and each block of one side visits each of the other.
    Vectors of different length never meet.
    """
    blocks = lambda rows, size, name: rows.groupBy("shard").agg(F.ceil(F.count("*") / size).alias(name))
    sizes = blocks(vectors, vector_rows, "vector_blocks").join(blocks(queries, query_rows, "query_blocks"), "shard")
    block_of = lambda column, count: F.pmod(F.xxhash64(column), F.col(count))
    visits = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    left = vectors.join(sizes, "shard").select(
        *vectors.columns, F.size("vector").alias("width"), block_of("vec_id", "vector_blocks").alias("vector_block"), visits("query_blocks").alias("query_block")
    )
    right = queries.join(sizes, "shard").select(
        *queries.columns, F.size("query").alias("width"), block_of("query_id", "query_blocks").alias("query_block"), visits("vector_blocks").alias("vector_block")
    )

    def compare(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = search(stored, asked) if len(stored) and len(asked) else ([], [], [])
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    keys = ("shard", "width", "vector_block", "query_block")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, HIT_TYPE.format(score_type))


def best_hits(hits: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest scores per query, ties to the smaller id.

    A vector that was found more than once counts once, with its highest score.
    """
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of different ids, ties to the smaller id."""
    wanted = k
    while True:
        if len(scores) > wanted:
            places = np.flatnonzero(scores >= np.partition(scores, len(scores) - wanted)[len(scores) - wanted])
        else:
            places = np.arange(len(scores))
        places = places[np.lexsort((ids[places], -scores[places]))]
        _, first = np.unique(ids[places], return_index=True)
        if len(first) >= k or len(places) == len(scores):
            return places[np.sort(first)[:k]]
        wanted = 2 * len(places)
