"""Intermediate results kept in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchline.session import checkpoint_dir, shuffles_removed


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    Later reads come from storage that every executor reaches, so they survive
    the loss of an executor and never repeat the work that made the rows.
    """
    checkpoint_dir(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        return df.select("*").checkpoint()  # a statement of its own, planned with the setting
