"""Keep a saved table of form features up to date as late and corrected results arrive.

A match's form comes from each side's matches before it, so one late result
changes the form of a few later matches and of no others. An update finds the
team days whose form window a change enters, computes those again, and rewrites
only the years that hold them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.operators.current import current_matches
from pitchline.operators.timeline import TIMELINE_INPUT, team_day_form, team_timeline
from pitchline.plans.features import FEATURE_START, FORM_COLUMNS, attach_sides, clean_matches, team_days
from pitchline.session import path_exists, source_tag, work_path
from pitchline.sources import Tables
from pitchline.sources.tables import stage_table

LATE_FROM = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
SIDE_FORM = [f"{column}_{side}" for side in ("local", "away") for column in FORM_COLUMNS]
MATCH = ["match_id", "loaded_at", *TIMELINE_INPUT]


def _with_form(matches: DataFrame, among: DataFrame, n: int) -> DataFrame:
    """``matches`` with both sides' form, from the timeline of the matches ``among``."""
    form = team_day_form(among, n)
    return attach_sides(matches, form, FORM_COLUMNS).select(*MATCH, *SIDE_FORM, F.year("date").alias("year"))


def save_form_table(results: DataFrame, path: str, n: int = 3) -> None:
    """Write every current match with both sides' form over their previous ``n`` matches, by year."""
    matches = stage_table(clean_matches(current_matches(results, TIMELINE_INPUT)), "current_matches")
    # One sort by year puts each year into few files.
    table = _with_form(matches, team_timeline(matches, clean_names=False), n)
    table.repartitionByRange("year", "match_id").write.mode("overwrite").partitionBy("year").parquet(path)


def form_table(spark: SparkSession, path: str) -> DataFrame:
    """The saved matches and their form; fails with ``FileNotFoundError`` when there is no table."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        raise FileNotFoundError(f"no form table at {path}; save one first")
    return spark.read.parquet(path).where("match_id IS NOT NULL")


def _entered_days(timeline: DataFrame, changes: DataFrame, n: int) -> DataFrame:
    """``(team, date)`` of every team day whose previous ``n`` matches hold, or held, one of the ``changes``.

    Counted on one row per team and day: a day is entered when fewer than ``n``
    matches of the team lie between the change and the day.
    """
    day = lambda rows, matches, changed: rows.select("team", "date", F.lit(matches).alias("matches"), F.lit(changed).alias("changed"))
    marked = day(timeline, 1, False).unionByName(day(changes, 0, True)).groupBy("team", "date").agg(F.sum("matches").alias("matches"), F.max("changed").alias("changed"))
    earlier = Window.partitionBy("team").orderBy("date")
    # Stored, as it is read twice below.
    counted = stage_table(marked.withColumn("upto", F.sum("matches").over(earlier)), "counted_days")
    reached = counted.where("changed").select("team", F.explode(F.sequence("upto", F.col("upto") + n - 1)).alias("before")).distinct()
    entered = counted.where("matches > 0").withColumn("before", F.col("upto") - F.col("matches")).join(reached, ["team", "before"])
    return entered.select("team", "date").unionByName(changes.select("team", "date")).distinct()


def update_form_table(results: DataFrame, path: str, n: int = 3) -> DataFrame:
    """Bring the saved table up to date with newer deliveries in ``results``; return what changed.

    One row per match whose date or form differs: ``match_id``, ``old`` and
    ``new`` (structs of the table's columns, null where that table lacks the
    match). Afterwards the table equals one saved anew from all deliveries.
    Deliveries that repeat what the table holds change nothing, so an update that
    was cut short or runs again does no harm.
    """
    spark = results.sparkSession
    saved = form_table(spark, path)
    newest = saved.agg(F.max("loaded_at")).first()[0]
    late = results if newest is None else results.where(F.col("loaded_at") >= F.lit(newest))
    late = clean_matches(current_matches(late, TIMELINE_INPUT))
    held = saved.select("match_id", F.struct(*TIMELINE_INPUT).alias("held"))
    news = F.struct(*TIMELINE_INPUT)
    changed = stage_table(late.join(held, "match_id", "left").where(~F.col("held").eqNullSafe(news)), "late_matches")
    if changed.isEmpty():
        return _differences(saved.limit(0), saved.limit(0))

    matches = saved.select(*MATCH).join(changed, "match_id", "left_anti").unionByName(changed.select(*MATCH))
    matches = stage_table(matches, "current_matches")
    timeline = team_timeline(matches, clean_names=False)
    touched = team_days(changed).unionByName(team_days(changed.where("held IS NOT NULL").select("held.*"))).distinct()
    entered = _entered_days(timeline, touched, n)
    again = timeline.join(entered, ["team", "date"], "left_semi").select("match_id").union(changed.select("match_id")).distinct()
    again = stage_table(matches.join(again, "match_id", "left_semi"), "matches_again")
    teams = team_days(again).select("team").distinct()
    fresh = stage_table(_with_form(again, timeline.join(teams, "team", "left_semi"), n), "new_form")
    stale = stage_table(saved.join(fresh, "match_id", "left_semi"), "old_form")

    # One value per year of the table.
    years = [row.year for row in fresh.select("year").union(stale.select("year")).distinct().collect()]
    kept = saved.where(F.col("year").isin(years)).join(fresh, "match_id", "left_anti")
    # A row without a match in each year, so that a year that lost all its matches is overwritten too.
    empty = spark.createDataFrame([(year,) for year in years], "year int")
    rows = stage_table(kept.unionByName(fresh).unionByName(empty, allowMissingColumns=True), "form_years")
    rows.repartitionByRange("year", "match_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path)
    return _differences(stale, fresh)


def _differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Matches whose date or form differs between two tables, each with its row in both."""
    side = lambda rows, name: rows.select("match_id", F.struct("date", *SIDE_FORM).alias(name))
    both = side(old, "old").join(side(new, "new"), "match_id", "full")
    return both.where(reduce(or_, (~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in ["date", *SIDE_FORM])))


def apply_late_results(spark: SparkSession, base_dir: str, cut: dt.datetime = LATE_FROM) -> DataFrame:
    """Save the form table as of ``cut``, bring it up to date, and report every match since 1993 whose date or form changed."""
    results = Tables(spark, base_dir).match_results
    path = work_path(spark, "tables", f"match_form-{source_tag(base_dir)}")
    save_form_table(results.where(F.col("loaded_at") < F.lit(cut)), path)
    changes = update_form_table(results, path)
    # A match that moved over the first day of the feature table is in one of the two tables only.
    shown = lambda name: F.when(F.col(f"{name}.date") >= F.lit(FEATURE_START), F.col(name)).alias(name)
    shown_changes = changes.select("match_id", shown("old"), shown("new")).where("old IS NOT NULL OR new IS NOT NULL")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return shown_changes.select(
        "match_id",
        change.alias("change"),
        F.coalesce("new.date", "old.date").alias("date"),
        *(F.col(f"{name}.{column}").alias(f"{name}_{column}") for name in ("old", "new") for column in SIDE_FORM),
    )
