"""Row numbers in a given order, counted without sorting a group in one task.

Spark sorts by ranges, so a sorted table's rows lie in parts that follow each
other, however few keys they have. Counts per part turn a row's place in its part
into its place in the table; the place within a key follows from the place of
the key's first row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchline.sources.tables import stage_table

# monotonically_increasing_id holds the part in its upper bits and the row in these.
ROW_BITS = 33


def numbered(df: DataFrame, order: Sequence[str | Column], name: str, keys: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``name``: each row's number from 1 in ``order``, within its ``keys`` if given.

    ``order`` must leave no ties for the numbers to be the same every time.
    Rows with null keys stay and count as one key. An empty table stays empty.
    """
    placed = stage_table(df.orderBy(*keys, *order).withColumn("_number_place", F.monotonically_increasing_id()), "ordered")
    part = F.shiftrightunsigned("_number_place", ROW_BITS)
    # One row per part of the sorted table.
    earlier = Window.orderBy("_number_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(part.alias("_number_part")).agg(F.count("*").alias("_number_rows")).select(
        "_number_part", F.coalesce(F.sum("_number_rows").over(earlier), F.lit(0)).alias("_number_offset")
    )
    row = F.col("_number_place").bitwiseAND((1 << ROW_BITS) - 1)
    out = placed.join(F.broadcast(offsets), part == F.col("_number_part")).withColumn(name, F.col("_number_offset") + row + 1)
    out = out.drop("_number_place", "_number_part", "_number_offset")
    if not keys:
        return out
    firsts = out.groupBy(*(F.col(key).alias(f"_number_key_{at}") for at, key in enumerate(keys))).agg(F.min(name).alias("_number_first"))
    same = [F.col(key).eqNullSafe(F.col(f"_number_key_{at}")) for at, key in enumerate(keys)]
    out = out.join(firsts, reduce(and_, same)).withColumn(name, F.col(name) - F.col("_number_first") + 1)
    return out.drop("_number_first", *(f"_number_key_{at}" for at in range(len(keys))))
