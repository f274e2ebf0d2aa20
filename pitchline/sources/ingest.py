"""Ingestion of the raw feeds: validation, quarantine, cleaning and dedupe.

Each ingest step is a pure DataFrame function plus a writer that overwrites
its output, so a rerun replaces the previous result instead of appending.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions.dates import parse_mixed_date
from pitchline.functions.text import strip_whitespace
from pitchline.operators.current import invalid_reason, latest_per_key
from pitchline.sources.schemas import MATCH_RESULTS
from pitchline.sources.tables import write_table

RESULT_COLUMNS = [f.name for f in MATCH_RESULTS.fields]


def split_results(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the results feed into valid rows and quarantined rows with a reason.

    Invalid: a missing team name, the same team on both sides once whitespace
    is removed, or a negative score. Missing scores are valid.
    """
    tagged = results.withColumn("_reason", invalid_reason())
    valid = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    quarantined = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, quarantined


def ingest_match_results(spark: SparkSession, results: DataFrame, out_dir: str) -> DataFrame:
    """Write valid results rows once each, and the invalid ones to a quarantine.

    Exact re-deliveries collapse to one row; different versions of a match
    all stay. Both outputs are overwritten, so a rerun never appends twice.
    Returns the written results table.
    """
    valid, quarantined = split_results(results)
    table = os.path.join(out_dir, "results")
    write_table(valid.dropDuplicates(RESULT_COLUMNS), table)
    write_table(quarantined, os.path.join(out_dir, "quarantine"))
    return spark.read.schema(MATCH_RESULTS).parquet(table)


def current_valid_results(results: DataFrame) -> DataFrame:
    """One row per match_id: its valid row with the greatest loaded_at."""
    valid, _ = split_results(results)
    return latest_per_key(valid, ["match_id"], ["loaded_at"])


#: Of the rating rows of one team and day, the greatest in this order counts. NULL is lowest.
RATING_ORDER = ("rating", "change")


def ranking_order() -> list[Column]:
    """Of the ranking rows of one team and day, the greatest in this order counts. NULL is lowest."""
    return [F.col("file_seq"), F.col("total_points"), -F.col("rank")]


def ranking_rows(ranking: DataFrame) -> DataFrame:
    """Every ranking row with its whitespace-free team name."""
    return ranking.select("rank_date", strip_whitespace("country_full").alias("team"), "total_points", "rank", "file_seq")


def ranking_releases(ranking: DataFrame) -> DataFrame:
    """One ranking row per (whitespace-free team, rank_date).

    Among rows sharing it: the highest file_seq, then the greatest
    total_points (NULL lowest), then the smallest rank (NULL last). Every
    value comes from the one chosen row.
    """
    return latest_per_key(ranking_rows(ranking), ["team", "rank_date"], ranking_order())


def parse_elo(elo: DataFrame) -> DataFrame:
    """Every rating row with its parsed date and a flag for text that parses."""
    parsed = elo.withColumn("elo_date", parse_mixed_date("date"))
    return parsed.withColumn("parsed", F.col("elo_date").isNotNull())


def elo_rows(elo: DataFrame) -> DataFrame:
    """Every rating row whose date parses, with its whitespace-free team name."""
    return parse_elo(elo).filter("parsed").select("elo_date", strip_whitespace("team").alias("team"), "rating", "change")


def elo_ratings(elo: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rating table and quarantine.

    Dates parse as yyyy-MM-dd or month-first M/d/yyyy; other text goes to the
    quarantine. One row per (whitespace-free team, day): the greatest rating
    (NULL lowest), then the greatest change (NULL lowest).
    """
    parsed = parse_elo(elo)
    quarantined = parsed.filter(~F.col("parsed")).drop("parsed").withColumn("reason", F.lit("unparseable date"))
    return latest_per_key(elo_rows(elo), ["team", "elo_date"], RATING_ORDER), quarantined


def write_elo_ratings(spark: SparkSession, elo: DataFrame, out_dir: str) -> DataFrame:
    clean, quarantined = elo_ratings(elo)
    table = os.path.join(out_dir, "elo_ratings")
    write_table(clean, table)
    write_table(quarantined, os.path.join(out_dir, "elo_quarantine"))
    return spark.read.parquet(table)


def write_ranking_releases(spark: SparkSession, ranking: DataFrame, out_dir: str) -> DataFrame:
    table = os.path.join(out_dir, "ranking_releases")
    write_table(ranking_releases(ranking), table)
    return spark.read.parquet(table)
