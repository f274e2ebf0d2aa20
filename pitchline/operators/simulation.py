"""Monte Carlo tables: simulated outcomes, points tables and qualification rates.

Every random draw is a hash of (seed, match, scenario), so a simulation
repeats exactly however Spark splits the rows. Scenario rows are produced
with ``explode(sequence(...))`` next to the data and aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.functions.probability import categorical_draw, hashed_uniform


def simulate(fixtures: DataFrame, scenarios: int, seed: int) -> DataFrame:
    """One outcome per (fixture, scenario): 0 draw, 1 home win, 2 away win.

    ``fixtures`` holds match_id, home_team, away_team, p_draw, p_home, p_away.
    """
    s = fixtures.select(
        "match_id", "home_team", "away_team", "p_draw", "p_home",
        F.explode(F.sequence(F.lit(0), F.lit(scenarios - 1))).alias("scenario"),
    )
    u = hashed_uniform(seed, F.col("match_id"), F.col("scenario"))
    return s.select("scenario", "match_id", "home_team", "away_team",
                    categorical_draw(u, F.col("p_draw"), F.col("p_home")).alias("outcome"))


def scenario_points(outcomes: DataFrame) -> DataFrame:
    """League points (3 win, 1 draw) per (scenario, team)."""
    sides = outcomes.select("scenario", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"),
                 F.when(F.col("outcome") == 1, 3).when(F.col("outcome") == 0, 1).otherwise(0).alias("pts")),
        F.struct(F.col("away_team").alias("team"),
                 F.when(F.col("outcome") == 2, 3).when(F.col("outcome") == 0, 1).otherwise(0).alias("pts")),
    )))
    return sides.groupBy("scenario", "team").agg(F.sum("pts").alias("points"))


def first_appearance(fixtures: DataFrame) -> DataFrame:
    """Per team: its first fixture in (date, match_id, home first) order, as a sortable struct."""
    sides = fixtures.select(F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.struct("date", "match_id", F.lit(0).alias("side")).alias("k")),
        F.struct(F.col("away_team").alias("team"), F.struct("date", "match_id", F.lit(1).alias("side")).alias("k")),
    )))
    return sides.groupBy("team").agg(F.min("k").alias("first_key"))


def qualification_rates(
    teams: DataFrame, fixtures: DataFrame, scenarios: int, seed: int, advance: int = 2
) -> DataFrame:
    """Percentage of scenarios in which each group team finishes in the top ``advance``.

    ``teams`` holds group_name and team. Within a group, teams are ordered
    by points, then by their first fixture appearance, then by name.
    """
    points = scenario_points(simulate(fixtures, scenarios, seed))
    order_key = teams.join(first_appearance(fixtures), "team", "left")
    grid = order_key.select(
        "group_name", "team", "first_key", F.explode(F.sequence(F.lit(0), F.lit(scenarios - 1))).alias("scenario")
    )
    table = grid.join(points, ["scenario", "team"], "left").withColumn("points", F.coalesce("points", F.lit(0)))
    w = Window.partitionBy("scenario", "group_name").orderBy(
        F.desc("points"), F.asc_nulls_last("first_key"), F.asc("team")
    )
    ranked = table.withColumn("qualified", (F.row_number().over(w) <= advance).cast("double"))
    return ranked.groupBy("group_name", "team").agg((F.avg("qualified") * 100.0).alias("pct"))
