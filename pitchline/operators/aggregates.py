"""Team and tournament summaries over cleaned current matches.

Inputs are match tables with whitespace-free names (see
``plans.features.base_match_results``). Every summary is a grouped
aggregate, so Spark combines partial results on the map side before any
shuffle and a busy team never forms one large group of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.functions.outcomes import match_result
from pitchline.operators.numbering import numbered


def both_scores(df: DataFrame) -> DataFrame:
    return df.filter(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


def goals_by_year(matches: DataFrame, tournament: str) -> DataFrame:
    t = matches.filter(F.col("tournament") == F.lit(tournament))
    played = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    return t.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(played, 1)).alias("played"),
        F.avg(F.when(played, F.col("home_score") + F.col("away_score"))).alias("mean_goals"),
    )


def margin_by_year(matches: DataFrame, tournament: str) -> DataFrame:
    t = both_scores(matches.filter(F.col("tournament") == F.lit(tournament)))
    return t.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("played"),
        F.avg(F.abs(F.col("home_score") - F.col("away_score"))).alias("mean_margin"),
    )


def _sides(matches: DataFrame) -> DataFrame:
    views = F.array(
        F.struct(F.lit(0).alias("side"), F.col("home_team").alias("team"),
                 F.col("home_score").alias("gf"), F.col("away_score").alias("ga")),
        F.struct(F.lit(1).alias("side"), F.col("away_team").alias("team"),
                 F.col("away_score").alias("gf"), F.col("home_score").alias("ga")),
    )
    return matches.select("match_id", F.inline(views))


def team_totals(matches: DataFrame) -> DataFrame:
    """Per team: goals at home, away and in total, and matches on each side.

    Goal sums skip missing scores and are 0 when nothing is added; match
    counts include unplayed matches.
    """
    s = _sides(matches)
    home, away = F.col("side") == 0, F.col("side") == 1

    def total(c: F.Column) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    out = s.groupBy("team").agg(
        total(F.when(home, F.col("gf"))).alias("home_for"),
        total(F.when(home, F.col("ga"))).alias("home_against"),
        total(F.when(away, F.col("gf"))).alias("away_for"),
        total(F.when(away, F.col("ga"))).alias("away_against"),
        # A current match has one row per side, so counting rows counts distinct matches.
        F.count(F.when(home, 1)).alias("home_matches"),
        F.count(F.when(away, 1)).alias("away_matches"),
    )
    return out.withColumns({
        "goals_for": F.col("home_for") + F.col("away_for"),
        "goals_against": F.col("home_against") + F.col("away_against"),
        "total_matches": F.col("home_matches") + F.col("away_matches"),
    })


def team_efficiency(matches: DataFrame, min_matches: int = 300) -> DataFrame:
    """Goals per match for teams with strictly more than ``min_matches`` matches."""
    t = team_totals(matches).filter(F.col("total_matches") > F.lit(min_matches))
    return t.select(
        "team",
        "total_matches",
        "goals_for",
        "goals_against",
        F.try_divide(F.col("goals_for"), F.col("total_matches")).cast("double").alias("scored_per_match"),
        F.try_divide(F.col("goals_against"), F.col("total_matches")).cast("double").alias("conceded_per_match"),
    )


def efficiency_summary(efficiency: DataFrame) -> DataFrame:
    return efficiency.agg(
        F.count(F.lit(1)).alias("teams"),
        F.avg("scored_per_match").alias("mean_scored"),
        F.avg("conceded_per_match").alias("mean_conceded"),
        F.max("scored_per_match").alias("max_scored"),
    )


def top_k(df: DataFrame, value: str, k: int, descending: bool) -> DataFrame:
    """The k rows best in ``value``, ties by team name; numbered 1..k."""
    order = [F.desc(value) if descending else F.asc(value), F.asc("team")]
    best = df.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "team", value)


def tournament_summary(matches: DataFrame) -> DataFrame:
    played = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    res = match_result("home_score", "away_score")
    g = matches.groupBy("tournament", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(played, 1)).alias("played"),
        F.count(F.when(res == 1, 1)).alias("home_wins"),
        F.count(F.when(res == 0, 1)).alias("draws"),
        F.count(F.when(res == 2, 1)).alias("away_wins"),
        F.coalesce(F.sum(F.when(played, F.col("home_score") + F.col("away_score"))), F.lit(0)).cast("long").alias("goals"),
        F.avg(F.when(played, F.abs(F.col("home_score") - F.col("away_score")))).alias("mean_margin"),
    )
    g = g.withColumn("mean_goals", F.try_divide(F.col("goals"), F.col("played")).cast("double"))
    return g.select("tournament", "year", "matches", "played", "home_wins", "draws", "away_wins", "goals",
                    "mean_goals", "mean_margin")


def head_to_head(matches: DataFrame) -> DataFrame:
    """Record of every unordered pair of teams that have met in a played match."""
    m = both_scores(matches).filter(F.col("home_team") != F.col("away_team"))
    first_is_home = F.col("home_team") < F.col("away_team")
    g1 = F.when(first_is_home, F.col("home_score")).otherwise(F.col("away_score"))
    g2 = F.when(first_is_home, F.col("away_score")).otherwise(F.col("home_score"))
    pairs = m.select(
        F.least("home_team", "away_team").alias("team_1"),
        F.greatest("home_team", "away_team").alias("team_2"),
        g1.alias("g1"),
        g2.alias("g2"),
    )
    return pairs.groupBy("team_1", "team_2").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(F.col("g1") > F.col("g2"), 1)).alias("wins_1"),
        F.count(F.when(F.col("g1") == F.col("g2"), 1)).alias("draws"),
        F.count(F.when(F.col("g1") < F.col("g2"), 1)).alias("wins_2"),
        F.sum("g1").cast("long").alias("goals_1"),
        F.sum("g2").cast("long").alias("goals_2"),
    )


def standings(matches: DataFrame) -> DataFrame:
    """League table per (tournament, year) from played matches.

    Position orders teams by points, ties by the team's first appearance in
    that tournament and year in (date, match_id, home first) order.
    """
    m = both_scores(matches)
    views = F.array(
        F.struct(F.lit(0).alias("side"), F.col("home_team").alias("team"),
                 F.col("home_score").alias("gf"), F.col("away_score").alias("ga")),
        F.struct(F.lit(1).alias("side"), F.col("away_team").alias("team"),
                 F.col("away_score").alias("gf"), F.col("home_score").alias("ga")),
    )
    s = m.select("tournament", F.year("date").alias("year"), "date", "match_id", F.inline(views))
    g = s.groupBy("tournament", "year", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(F.col("gf") > F.col("ga"), 1)).alias("won"),
        F.count(F.when(F.col("gf") == F.col("ga"), 1)).alias("drawn"),
        F.count(F.when(F.col("gf") < F.col("ga"), 1)).alias("lost"),
        F.sum("gf").cast("long").alias("goals_for"),
        F.sum("ga").cast("long").alias("goals_against"),
        F.min(F.struct("date", "match_id", "side")).alias("_first"),
    )
    g = g.withColumn("points", (F.col("won") * 3 + F.col("drawn")).cast("long"))
    placed = numbered(g, [F.desc("points"), F.asc("_first")], "position", keys=["tournament", "year"])
    return placed.drop("_first").withColumn("position", F.col("position").cast("int"))


def class_weights(labelled: DataFrame, label: str = "result", classes: int = 3) -> DataFrame:
    """Per class: its row count and the balancing weight n / (classes * count)."""
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # One row per class reaches this window.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(label, "rows", (total / (F.lit(classes) * F.col("rows"))).alias("weight"))


def form_grid(form_rows: DataFrame, width: float = 0.5) -> DataFrame:
    rows = form_rows.filter(
        F.col("result").isNotNull() & F.col("diff_avg_goals_for").isNotNull() & F.col("diff_avg_points").isNotNull()
    )
    return rows.groupBy(
        F.floor(F.col("diff_avg_goals_for") / F.lit(width)).cast("long").alias("bin_x"),
        F.floor(F.col("diff_avg_points") / F.lit(width)).cast("long").alias("bin_y"),
        F.col("result"),
    ).agg(F.count(F.lit(1)).alias("matches"))
