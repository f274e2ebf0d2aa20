"""Current rows of a feed where later deliveries replace earlier ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.functions.text import strip_whitespace


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep, per key, the row that is greatest in ``order``.

    Planned as a hash aggregate of ``max_by(struct(row), struct(order))``:
    each map task keeps only its latest row per key before the shuffle, so a
    key with many deliveries never builds one large group.
    """
    cols = df.columns
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("_row"))
    return picked.select("_row.*").select(*cols)


def current_matches(results: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per match_id: its row with the greatest loaded_at.

    With ``columns`` only those (plus match_id and loaded_at) are carried
    through the shuffle, so the scan reads only them.
    """
    if columns is not None:
        keep = ["match_id", "loaded_at", *[c for c in columns if c not in ("match_id", "loaded_at")]]
        results = results.select(*keep)
    return latest_per_key(results, ["match_id"], ["loaded_at"])


def invalid_reason() -> Column:
    """Why a results row is quarantined, or NULL when it is valid."""
    h, a = strip_whitespace("home_team"), strip_whitespace("away_team")
    return (
        F.when(F.col("home_team").isNull() | F.col("away_team").isNull(), F.lit("missing team name"))
        .when(h == a, F.lit("same team on both sides"))
        .when((F.col("home_score") < 0) | (F.col("away_score") < 0), F.lit("negative score"))
    )


def played(df: DataFrame, home: str = "home_score", away: str = "away_score") -> DataFrame:
    """Rows with both scores present and not negative."""
    return df.filter(F.col(home).isNotNull() & F.col(away).isNotNull() & (F.col(home) >= 0) & (F.col(away) >= 0))
