"""Ordered work per key without building one huge partition for a hot key.

A plain ``Window.partitionBy('team').orderBy(...)`` sends every row of a team
to one task. When one team holds a large share of all rows, that task holds a
large share of the data. These helpers split the work instead:

1. ``keyed_sequence`` numbers rows within each key. It counts rows per
   (key, bucket), where the bucket is a coarse leading sort column such as
   the match day, takes a running total over that small count table, and
   numbers rows inside each (key, bucket) partition from that offset.
2. ``over_previous_rows`` evaluates a window over the previous ``n`` rows of
   a key. Rows are cut into blocks of consecutive sequence numbers; the last
   ``n`` rows of each block are copied into the next block as context, so a
   window over (key, block) sees exactly the rows it needs.

With no key the same helpers give a global order, where the count table has
one row per bucket value.

``over_history`` does this only for keys with many rows; the history of every
other key is moved once, as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DEFAULT_BLOCK = 4096
#: A key with more rows than this is spread over several tasks.
BUSY_ROWS = 5000


def keyed_sequence(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str | Column],
    seq_col: str = "seq",
    bucket_rank_col: str | None = None,
) -> DataFrame:
    """Add ``seq_col``: the 1-based position of each row within its key.

    ``order`` must start with ``bucket`` and give a total order within a key.
    With ``bucket_rank_col`` the position within (key, bucket) is kept too.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*keys) if keys else Window.partitionBy()
    running = running.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    # Null-safe, so that rows with a null key stay and count as one key.
    names = {name: f"_{at}_key" for at, name in enumerate([*keys, bucket])}
    offsets = counts.select(
        *(F.col(name).alias(other) for name, other in names.items()),
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
    )
    same = [F.col(name).eqNullSafe(F.col(other)) for name, other in names.items()]
    joined = df.join(offsets, on=reduce(and_, same), how="inner").drop(*names.values())
    within = Window.partitionBy(*keys, bucket).orderBy(*order)
    out = joined.withColumn("_rank", F.row_number().over(within))
    out = out.withColumn(seq_col, (F.col("_offset") + F.col("_rank")).cast("long")).drop("_offset")
    return out.withColumnRenamed("_rank", bucket_rank_col) if bucket_rank_col else out.drop("_rank")


def over_previous_rows(
    df: DataFrame,
    keys: Sequence[str],
    seq_col: str,
    n: int,
    exprs: dict[str, Callable[[WindowSpec], Column]],
    block: int = DEFAULT_BLOCK,
    include_current: bool = False,
) -> DataFrame:
    """Evaluate window expressions over the previous ``n`` rows of each key.

    ``exprs`` maps an output column to a function of the window spec, such as
    ``lambda w: F.avg('goals_for').over(w)``. The frame is rows ``-n .. -1``,
    or ``1-n .. 0`` with ``include_current``.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    block = max(block, n)
    keys = list(keys)
    pos = F.col(seq_col) - 1
    blk = F.floor(pos / F.lit(block)).cast("long")
    reach = n if not include_current else n - 1
    # Each row goes to its own block; the last ``reach`` rows of a block are
    # also sent, as context only, to the next block. One generator does both,
    # so the input is read once.
    own = F.struct(blk.alias("_blk"), F.lit(False).alias("_ctx"))
    copy = F.struct((blk + 1).alias("_blk"), F.lit(True).alias("_ctx"))
    near_end = F.pmod(pos, F.lit(block)) >= F.lit(block - reach) if reach > 0 else F.lit(False)
    targets = F.when(near_end, F.array(own, copy)).otherwise(F.array(own))
    parts = df.select("*", F.inline(targets))
    frame = (-n, -1) if not include_current else (1 - n, 0)
    w = Window.partitionBy(*keys, "_blk").orderBy(seq_col).rowsBetween(*frame)
    out = parts.withColumns({name: fn(w) for name, fn in exprs.items()})
    return out.filter(~F.col("_ctx")).drop("_blk", "_ctx")


def over_history(
    df: DataFrame,
    key: str,
    bucket: str,
    order: Sequence[str | Column],
    n: int,
    exprs: dict[str, Callable[[WindowSpec], Column]],
    seq_col: str = "seq",
    bucket_rank_col: str = "bucket_rank",
    busy_rows: int = BUSY_ROWS,
) -> DataFrame:
    """``over_previous_rows`` of a ``keyed_sequence``, with both of its numbers, for one key column.

    Only keys with more than ``busy_rows`` rows are cut into blocks. This never changes the result.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    # At most one row per ``busy_rows`` rows of the table.
    busy = F.broadcast(df.groupBy(F.col(key).alias("_busy")).agg(F.count("*").alias("_n")).where(F.col("_n") > busy_rows).drop("_n"))
    same = F.col(key).eqNullSafe(F.col("_busy"))
    cut = keyed_sequence(df.join(busy, same, "left_semi"), [key], bucket, order, seq_col, bucket_rank_col)
    cut = over_previous_rows(cut, [key], seq_col, n, exprs)
    history = Window.partitionBy(key).orderBy(*order)
    whole = df.join(busy, same, "left_anti").withColumns({
        seq_col: F.row_number().over(history).cast("long"),
        bucket_rank_col: F.row_number().over(Window.partitionBy(key, bucket).orderBy(*order)),
        **{name: fn(history.rowsBetween(-n, -1)) for name, fn in exprs.items()},
    })
    return whole.unionByName(cut)
