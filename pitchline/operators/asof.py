"""As-of join: attach to each left row the right row of the same key nearest in time.

Spark has no as-of join, and a range join would pair every match with every
rating of its team. Here both sides are moved once instead:

1. Left and right rows are unioned, and two running ``last(..., ignorenulls)``
   windows per key find the latest right row at or before, and the earliest at
   or after, each left time. Left rows keep their columns on the way, so
   nothing is joined back afterwards.
2. The history of a key with many rows is cut into buckets of time, so that it
   is spread over many tasks. Each bucket also gets the last right row before
   it and the first after it, so that no bucket needs to see another.

The right row's time and values travel as one struct, so a NULL value is
never filled in from a different row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from pitchline.operators.sequence import BUSY_ROWS
from pitchline.sources.tables import stage_table

DIRECTIONS = ("nearest", "backward", "forward")
DAY_MICROS = 86_400_000_000
#: Left rows without a key or time are spread over so many groups.
NULL_GROUPS = 1000


def _as_number(col: Column, is_date: bool) -> Column:
    return F.unix_date(col) if is_date else F.unix_micros(col.cast("timestamp"))


def _edges(rows: DataFrame, direction: str, is_date: bool) -> DataFrame:
    """Copies of ``rows`` (_k, _t, _o, _r, _b) for the buckets for which each is the nearest outside row.

    Only one row per key and bucket that holds any meets in the window below.
    """
    row = F.struct("_t", "_o", "_r")
    edges = rows.groupBy("_k", "_b", "_low", "_high").agg(
        F.max_by(row, F.struct(-_as_number(F.col("_t"), is_date), "_o")).alias("_first"), F.max_by(row, F.struct("_t", "_o")).alias("_last")
    )
    near = Window.partitionBy("_k").orderBy("_b")
    # A few rows per busy key, stored so that both uses below share one pass over the history.
    edges = stage_table(edges, "bucket_edges").withColumns({"_before": F.lag("_b").over(near), "_after": F.lead("_b").over(near)})
    until, since = F.coalesce("_after", "_high"), F.coalesce("_before", "_low")
    later = edges.where(F.col("_b") < until).select("_k", "_last.*", F.explode(F.sequence(F.col("_b") + 1, until)).alias("_b"))
    earlier = edges.where(F.col("_b") > since).select("_k", "_first.*", F.explode(F.sequence(since, F.col("_b") - 1)).alias("_b"))
    return {"backward": later, "forward": earlier}.get(direction) or later.unionByName(earlier)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    left_time: str,
    right_key: str,
    right_time: str,
    values: Sequence[str],
    direction: str = "nearest",
    allow_exact: bool = True,
    right_time_alias: str | None = None,
    bucket_days: int = 1461,
    order: Sequence[str | Column] = (),
    busy_rows: int = BUSY_ROWS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Left join of ``right`` onto ``left`` by key and nearest time.

    Of right rows with the same key and time, the one greatest in ``order``
    counts; without ``order`` there must be only one. With ``nearest`` an
    equal distance takes the earlier right row. ``allow_exact=False`` ignores
    right rows at exactly the left time (for leak-free features use
    ``direction='backward', allow_exact=False``). Left rows with a NULL key or
    time, or no candidate, get NULLs. Adds ``right_time_alias`` (default the
    right time column's name) and the value columns.

    Keys with more than ``busy_rows`` rows on both sides together are cut into
    buckets of ``bucket_days``. Neither changes the result. The keys are counted
    at once, in ``left`` or in ``counted``, which holds the same keys but may
    be cheaper to read.
    """
    if direction not in DIRECTIONS:
        raise ValueError(f"direction must be one of {DIRECTIONS}")
    out_time = right_time_alias or right_time
    is_date = isinstance(left.schema[left_time].dataType, DateType)
    bucket = F.floor(_as_number(F.col("_t"), is_date) / F.lit(bucket_days if is_date else bucket_days * DAY_MICROS))

    lefts = left.select(F.when(F.col(left_time).isNotNull(), F.col(left_key)).alias("_k"), F.col(left_time).alias("_t"), F.struct("*").alias("_l"))
    payload = F.struct(F.col(right_time).alias("_rt"), *[F.col(v) for v in values])
    best = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order] or [F.lit(0)])
    rights = right.where(F.col(right_key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(right_key).alias("_k"), F.col(right_time).alias("_t"), best.alias("_o"), payload.alias("_r")
    )
    # One row per busy key, so few that they fit anywhere. Left times outside the key's right rows go to its first or last bucket.
    keys = (left if counted is None else counted).where(F.col(left_key).isNotNull() & F.col(left_time).isNotNull())
    keys = keys.select(F.col(left_key).alias("_k"), F.lit(None).cast("long").alias("_b")).unionAll(rights.select("_k", bucket.alias("_b")))
    busy = keys.groupBy("_k").agg(F.count("*").alias("_n"), F.min("_b").alias("_low"), F.max("_b").alias("_high")).where(F.col("_n") > busy_rows)
    # Stored, as five places below read it and each would count again.
    busy = F.broadcast(stage_table(busy, "busy_keys"))
    lefts = lefts.join(busy, "_k", "left").withColumn(
        "_b",
        F.when(F.col("_k").isNull(), F.pmod(F.xxhash64("_l"), F.lit(NULL_GROUPS)))
        .when(F.col("_n").isNotNull(), F.greatest(F.least(bucket, "_high"), "_low")),
    )
    cut = F.when(F.col("_n").isNotNull(), bucket).alias("_b")
    each = rights.join(busy, "_k", "left").select("_k", "_t", "_o", "_r", cut)
    each = each.unionByName(_edges(rights.join(busy, "_k").select("*", bucket.alias("_b")), direction, is_date))
    # Ordering tag within one time: right rows first includes exact matches.
    right_tag, left_tag = (0, 1) if allow_exact else (1, 0)
    union = lefts.select("_k", "_b", "_t", "_l", F.lit(left_tag).alias("_tag")).unionByName(
        each.withColumn("_tag", F.lit(right_tag)), allowMissingColumns=True
    )

    if direction in ("nearest", "backward"):
        w_back = Window.partitionBy("_k", "_b").orderBy(F.col("_t").asc(), F.col("_tag").asc(), F.col("_o").asc())
        w_back = w_back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        union = union.withColumn("_prev", F.last("_r", ignorenulls=True).over(w_back))
    if direction in ("nearest", "forward"):
        w_fwd = Window.partitionBy("_k", "_b").orderBy(F.col("_t").desc(), F.col("_tag").asc(), F.col("_o").asc())
        w_fwd = w_fwd.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        union = union.withColumn("_next", F.last("_r", ignorenulls=True).over(w_fwd))
    found = union.where(F.col("_tag") == left_tag)

    if direction == "backward":
        pick = F.col("_prev")
    elif direction == "forward":
        pick = F.col("_next")
    else:
        t = _as_number(F.col("_t"), is_date)
        back_gap = t - _as_number(F.col("_prev._rt"), is_date)
        fwd_gap = _as_number(F.col("_next._rt"), is_date) - t
        pick = (
            F.when(F.col("_prev").isNull(), F.col("_next"))
            .when(F.col("_next").isNull(), F.col("_prev"))
            .when(back_gap <= fwd_gap, F.col("_prev"))
            .otherwise(F.col("_next"))
        )
    return found.select("_l", pick.alias("_m")).select(
        "_l.*", F.col("_m._rt").alias(out_time), *[F.col(f"_m.{v}").alias(v) for v in values]
    )
