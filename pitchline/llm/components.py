"""Connected components of a link table, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.storage import saved


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, root)``: each linked node and the smallest node that it reaches.

    Roots themselves have no row, nor do nodes without a link. Links are
    undirected; repeats and self-links are harmless, links with a null end are
    ignored. An empty link table gives an empty result.

    Every round rewires each node to the smallest node near it, first for its
    larger and then for its smaller neighbours, so that long chains collapse in
    a logarithmic number of rounds. A round is two minimum aggregates, combined
    before the shuffle, and two joins with one row per node; the links of one
    hub meet in one task there. Only a row count and a checksum reach the driver.
    """
    edges = saved(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
        .distinct()
    )
    before = None
    while True:
        after = tuple(edges.agg(F.count("*"), F.sum(F.hash("node", "root").cast("long"))).first())
        if after == before or after[0] == 0:
            return edges
        before = after
        edges = saved(_link_smaller(_link_larger(edges)))


def _nearest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("nearest"))


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    around = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    nearest = _nearest(around).withColumn("nearest", F.least("node", "nearest"))
    larger = edges.select(F.col("root").alias("node"), F.col("node").alias("other"))
    return larger.join(nearest, "node").select(F.col("other").alias("node"), F.col("nearest").alias("root")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    nearest = _nearest(edges)
    moved = edges.join(nearest, "node").select(F.col("root").alias("node"), F.col("nearest").alias("root"))
    own = nearest.select("node", F.col("nearest").alias("root"))
    return moved.where(F.col("node") != F.col("root")).unionByName(own).distinct()
