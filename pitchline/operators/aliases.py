"""Renaming teams to a rating source's spelling with alias maps.

Each map is applied once, whole-value and case-sensitively; chains inside
one map are not followed. The maps are applied in a fixed order: the ranking
map first, then the rating (elo) map on the already ranking-mapped names.
The maps are kept by hand and small, so each task gets them whole and the
renamed rows are not moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def alias_map(aliases: DataFrame, source: str) -> DataFrame:
    """(alias, name) pairs of one source; one per alias."""
    return (
        aliases.filter(F.col("source") == source)
        .select("alias", "name")
        .dropDuplicates(["alias"])
    )


def apply_alias(df: DataFrame, column: str, aliases: DataFrame, source: str, out: str | None = None) -> DataFrame:
    """Replace ``column`` by the map's name where it equals an alias; others stay."""
    out = out or column
    m = alias_map(aliases, source).withColumnRenamed("alias", "_alias").withColumnRenamed("name", "_name")
    joined = df.join(F.broadcast(m), F.col(column) == F.col("_alias"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_name"), F.col(column))).drop("_alias", "_name")


def with_source_names(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add the ranking spelling and the elo spelling of ``team`` as ``ranking_name`` and ``elo_name``."""
    ranked = apply_alias(df, "team", aliases, "ranking", out="ranking_name")
    return apply_alias(ranked, "ranking_name", aliases, "elo", out="elo_name")


def team_name_map(teams: DataFrame, aliases: DataFrame, team_col: str = "team") -> DataFrame:
    """For each distinct team name: its ranking spelling and its elo spelling.

    Returns (team, ranking_name, elo_name).
    """
    names = teams.select(F.col(team_col).alias("team")).where(F.col("team").isNotNull()).distinct()
    return with_source_names(names, aliases).select("team", "ranking_name", "elo_name")
