"""Structured Streaming jobs that keep current tables up to date.

Each job reads delivery files from a folder as a file stream with a declared
schema. Spark's file sink appends every row to the job's state folder exactly
once, under the reason for which it is quarantined, if any; the stream's
checkpoint beside it holds the progress. A stop and restart therefore never
loses or double counts a delivery, and a batch costs as much as its own rows.

Current results, form and latest ratings are aggregates over all rows kept so
far. They don't depend on the order of arrival, so late rows count however
late they come.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchline.functions.dates import parse_mixed_date
from pitchline.functions.outcomes import match_result, result_points
from pitchline.functions.text import strip_whitespace
from pitchline.operators.current import current_matches, invalid_reason, latest_per_key
from pitchline.sources.schemas import ELO_HISTORY, MATCH_RESULTS
from pitchline.sources.store import VersionedTable


def _received(
    spark: SparkSession, source: str, state_dir: str, schema: StructType, reason: Column, max_files: int | None
) -> DataFrame:
    """Add the files that are new under ``source`` to the kept rows, then return all of these.

    ``reason`` says why a row is quarantined; NULL accepts it.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = os.path.join(state_dir, "rows")
    sink = reader.parquet(source).withColumn("reason", reason).writeStream.format("parquet").partitionBy("reason")
    sink = sink.option("path", rows).option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
    sink.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(StructType([*schema.fields]).add("reason", "string")).parquet(rows)


def upsert_results(
    spark: SparkSession, source: str, state_dir: str, max_files: int | None = None
) -> DataFrame:
    """Apply every delivery under ``source`` to the current-results table under ``state_dir``.

    The table holds one row per match: its valid row with the greatest
    ``loaded_at``. It is written once per run, after the last batch, and returned.
    """
    rows = _received(spark, source, state_dir, MATCH_RESULTS, invalid_reason(), max_files)
    current = latest_per_key(rows.where(F.col("reason").isNull()).drop("reason"), ["match_id"], ["loaded_at"])
    table = VersionedTable(spark, os.path.join(state_dir, "current_results"), MATCH_RESULTS)
    return table.write(current, table.next_version())


def team_form_table(current: DataFrame, n: int = 3) -> DataFrame:
    """Form over the last ``n`` played matches of every team, from current rows.

    The rank filter over a per-team window lets Spark keep only the top
    ``n`` rows per team on each map task before the shuffle by team, so a
    team with a very long history never sends it all to one task.
    """
    played = current.filter(
        F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
        & (F.col("home_score") >= 0) & (F.col("away_score") >= 0)
    )
    res = match_result("home_score", "away_score")
    sides = played.select("match_id", "date", res.alias("result"), F.inline(F.array(
        F.struct(F.lit(0).alias("side"), strip_whitespace("home_team").alias("team"),
                 F.col("home_score").alias("gf"), F.col("away_score").alias("ga")),
        F.struct(F.lit(1).alias("side"), strip_whitespace("away_team").alias("team"),
                 F.col("away_score").alias("gf"), F.col("home_score").alias("ga")),
    ))).withColumn("pts", result_points("result", "side"))
    w = Window.partitionBy("team").orderBy(F.desc("date"), F.desc("match_id"), F.desc("side"))
    last = sides.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    return last.groupBy("team").agg(
        F.count(F.lit(1)).cast("int").alias("matches"),
        F.avg("gf").alias("avg_goals_for"),
        F.avg("ga").alias("avg_goals_against"),
        F.avg("pts").alias("avg_points"),
        F.max("date").alias("last_date"),
    )


def team_form(spark: SparkSession, source: str, state_dir: str, n: int = 3, max_files: int | None = None) -> DataFrame:
    """Each team's form over its last ``n`` played matches, after every delivery under ``source``."""
    rows = _received(spark, source, state_dir, MATCH_RESULTS, F.lit(None).cast("string"), max_files)
    return team_form_table(current_matches(rows, ["date", "home_team", "away_team", "home_score", "away_score"]), n)


def latest_elo(spark: SparkSession, source: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Each team's newest rating and its count of usable rating rows, after every delivery under ``source``."""
    day = parse_mixed_date("date")
    rows = _received(spark, source, state_dir, ELO_HISTORY, F.when(day.isNull(), "unparseable date"), max_files)
    usable = rows.where(F.col("reason").isNull() & F.col("rating").isNotNull())
    usable = usable.select(strip_whitespace("team").alias("team"), day.alias("rating_date"), "rating", "change")
    newest = F.struct("rating_date", "rating", F.col("change").isNotNull(), "change")
    best = usable.groupBy("team").agg(
        F.max_by(F.struct("rating_date", "rating", "change"), newest).alias("best"), F.count("*").alias("ratings")
    )
    return best.select("team", "best.*", "ratings")
