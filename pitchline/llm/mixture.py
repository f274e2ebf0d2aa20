"""Mix sources to target weights that change over the course of training.

Each source has a weight at the start and one at the end of training. The
integral of its schedule is its share of the mix; inverting the cumulative
demand tells at which point of training each of its documents is due, and
sorting by that point gives the training order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Weights at the start and end of training, dealt to the sources in name order and repeated. Their means are 3, 1 and 2.
SCHEDULE = ((2.0, 4.0), (1.0, 1.0), (3.0, 1.0))

#: Documents of a source are ordered in this many parts, so that no task orders a whole source.
PARTS = 4096

#: Keys of sources start with "=", so that a source without a name differs from one with an empty name.
NO_SOURCE = ""


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, schedule: tuple, total_share: float, max_repeats: float) -> DataFrame:
    """Add ``schedule`` and ``target`` words to one row per source (``source_key``, ``source_size``).

    Targets share ``total_share`` of all words by mean weight, but none exceeds
    ``max_repeats`` times its source; the excess goes to the others by weight.
    That is one common rate per unit of weight, cut off at each source's
    ceiling. The rate is the largest of those that result from filling the
    sources in the order in which they reach their ceilings.
    """
    names = Window.orderBy(F.col("source_key") == NO_SOURCE, "source_key")
    turn = F.pmod(F.row_number().over(names) - 1, F.lit(len(schedule)))
    pairs = F.array(*(F.struct(F.lit(float(first)).alias("first"), F.lit(float(last)).alias("last")) for first, last in schedule))
    weighted = sizes.withColumn("schedule", F.get(pairs, turn)).select(
        "*",
        ((F.col("schedule.first") + F.col("schedule.last")) / 2).alias("weight"),
        (F.col("source_size") * F.lit(float(max_repeats))).alias("ceiling"),
    )
    everywhere = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    from_here = Window.orderBy((F.col("ceiling") / F.col("weight")).desc(), "source_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ceilings_before = F.sum("ceiling").over(everywhere) - F.sum("ceiling").over(from_here)
    rate = (F.sum("source_size").over(everywhere) * total_share - ceilings_before) / F.sum("weight").over(from_here)
    return (
        weighted.withColumn("rate", rate)
        .withColumn("rate", F.max("rate").over(everywhere))
        .withColumn("target", F.least(F.col("rate") * F.col("weight"), F.col("ceiling")))
        .drop("rate", "ceiling", "weight")
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    schedule: tuple = SCHEDULE,
    total_share: float = 1.5,
    max_repeats: float = 2.0,
) -> DataFrame:
    """``(row, size, source_size, target, taken, uses, order)``, one row per input row.

    ``row`` holds the input's columns. ``uses`` lists each time that the mix
    reads the document: its ``position`` in training, from 0 to 1, and the
    ``words`` read; ``taken`` is their sum. Sort by ``position`` and then by
    ``order``, a hash, for the order of training. A source is read in a fixed random
    order, again from the start if its target exceeds it, until the target is
    met to the word, so the document at that point is read in part.

    A null source is a source of its own, after all others. Documents without
    words take no part. Rows may repeat and ids may be null; a rerun gives the
    same plan. An empty table gives an empty result.
    """
    order = F.xxhash64(F.col(id_col), size)
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(NO_SOURCE)).alias("source_key"),
        size.alias("size"),
        order.alias("order"),
        F.pmod(order, F.lit(PARTS)).alias("part"),
    )
    parts = rows.groupBy("source_key", "part").agg(F.sum("size").alias("part_size"))
    sources = parts.groupBy("source_key").agg(F.sum("part_size").alias("source_size"))
    earlier_parts = Window.partitionBy("source_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        parts.select("source_key", "part", F.coalesce(F.sum("part_size").over(earlier_parts), F.lit(0)).alias("part_start"))
        .join(source_targets(sources, schedule, total_share, max_repeats), "source_key")
    )
    earlier_rows = Window.partitionBy("source_key", "part").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("part_start") + F.coalesce("size_before", F.lit(0))
    words = lambda turn: F.greatest(
        F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - start - turn * F.col("source_size"))
    )
    turns = F.transform(
        F.sequence(F.lit(0), F.lit(math.ceil(max_repeats) - 1)),
        lambda turn: F.struct(
            training_position(
                F.try_divide(start + turn * F.col("source_size") + words(turn) / 2, F.round("target")), F.col("schedule")
            ).alias("position"),
            words(turn).alias("words"),
        ),
    )
    return (
        rows.withColumn("size_before", F.sum("size").over(earlier_rows))
        .join(plan, ["source_key", "part"])
        .withColumn("uses", F.filter(turns, lambda use: use["words"] > 0))
        .select(
            "row", "size", "source_size", "target",
            F.aggregate("uses", F.lit(0).cast("long"), lambda total, use: total + use["words"]).alias("taken"),
            "uses",
            "order",
        )
    )


def training_position(share: Column, schedule: Column) -> Column:
    """When a source has delivered ``share`` of its words: the inverse of its schedule's integral."""
    first, last = schedule["first"], schedule["last"]
    return F.when(share > 0, share * (first + last) / (first + F.sqrt(first * first + share * (last * last - first * first))))
