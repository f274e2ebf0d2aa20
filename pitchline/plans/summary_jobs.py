"""Jobs that summarise teams, tournaments and the labelled match set."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators import aggregates as agg
from pitchline.operators import strength
from pitchline.operators.current import played
from pitchline.plans import features as fe
from pitchline.plans.sql_fragments import CLEAN_CURRENT, DAY_FORM_FROM_FORM, ROLLING_FORM_FROM_TL, TIMELINE_FROM_M
from pitchline.sources import Tables
from pitchline.sources.tables import stage_table

DEFAULT_TOURNAMENT = "FIFAWorldCup"
MIN_MATCHES = 300
TOP_K = 15
TRAINING_END = dt.date(2026, 6, 1)
DEFAULT_CUT = dt.date(2024, 1, 1)


SCORES = ("home_score", "away_score")
TEAM_COLUMNS = ("match_id", "home_team", "away_team", *SCORES)


def _base(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return fe.base_match_results(Tables(spark, base_dir).match_results, columns)


def _name(value: str) -> str:
    return value if value is None else "".join(ch for ch in value if not ch.isspace())


def goals_by_year(spark: SparkSession, base_dir: str, tournament: str = DEFAULT_TOURNAMENT) -> DataFrame:
    """Mean goals per played match for each year of one tournament."""
    return agg.goals_by_year(_base(spark, base_dir, "date", "tournament", *SCORES), _name(tournament))


GOALS_BY_YEAR_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS matches,
       count(*) FILTER (WHERE home_score IS NOT NULL AND away_score IS NOT NULL) AS played,
       avg(home_score + away_score) AS mean_goals
FROM ({CLEAN_CURRENT}) WHERE tournament = 'FIFAWorldCup' GROUP BY 1
"""


def margin_by_year(spark: SparkSession, base_dir: str, tournament: str = DEFAULT_TOURNAMENT) -> DataFrame:
    """Mean absolute goal margin per played match for each year of one tournament."""
    return agg.margin_by_year(_base(spark, base_dir, "date", "tournament", *SCORES), _name(tournament))


MARGIN_BY_YEAR_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS played, avg(abs(home_score - away_score)) AS mean_margin
FROM ({CLEAN_CURRENT})
WHERE tournament = 'FIFAWorldCup' AND home_score IS NOT NULL AND away_score IS NOT NULL GROUP BY 1
"""

SIDES = f"""
m AS ({CLEAN_CURRENT}),
s AS (SELECT match_id, 0 AS side, home_team AS team, home_score AS gf, away_score AS ga FROM m
      UNION ALL SELECT match_id, 1, away_team, away_score, home_score FROM m),
tot AS (
  SELECT team,
         CAST(coalesce(sum(gf) FILTER (WHERE side = 0), 0) AS BIGINT) AS home_for,
         CAST(coalesce(sum(ga) FILTER (WHERE side = 0), 0) AS BIGINT) AS home_against,
         CAST(coalesce(sum(gf) FILTER (WHERE side = 1), 0) AS BIGINT) AS away_for,
         CAST(coalesce(sum(ga) FILTER (WHERE side = 1), 0) AS BIGINT) AS away_against,
         count(DISTINCT match_id) FILTER (WHERE side = 0) AS home_matches,
         count(DISTINCT match_id) FILTER (WHERE side = 1) AS away_matches
  FROM s GROUP BY team),
eff AS (
  SELECT team, home_matches + away_matches AS total_matches, home_for + away_for AS goals_for,
         home_against + away_against AS goals_against,
         (home_for + away_for) / (home_matches + away_matches) AS scored_per_match,
         (home_against + away_against) / (home_matches + away_matches) AS conceded_per_match
  FROM tot WHERE home_matches + away_matches > 300)
"""


def team_goal_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goals scored and conceded per team at home, away and in total."""
    t = agg.team_totals(_base(spark, base_dir, *TEAM_COLUMNS))
    return t.select("team", "home_for", "home_against", "away_for", "away_against", "goals_for", "goals_against")


TEAM_GOAL_TOTALS_SQL = f"""
WITH {SIDES}
SELECT team, home_for, home_against, away_for, away_against, home_for + away_for AS goals_for,
       home_against + away_against AS goals_against FROM tot
"""


def team_appearances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches per team at home, away and in total."""
    t = agg.team_totals(_base(spark, base_dir, *TEAM_COLUMNS))
    return t.select("team", "home_matches", "away_matches", "total_matches")


TEAM_APPEARANCES_SQL = f"""
WITH {SIDES}
SELECT team, home_matches, away_matches, home_matches + away_matches AS total_matches FROM tot
"""


def team_efficiency(spark: SparkSession, base_dir: str, min_matches: int = MIN_MATCHES) -> DataFrame:
    """Goals scored and conceded per match for teams with more than ``min_matches`` matches."""
    return agg.team_efficiency(_base(spark, base_dir, *TEAM_COLUMNS), min_matches)


TEAM_EFFICIENCY_SQL = f"WITH {SIDES} SELECT * FROM eff"


def efficiency_summary(spark: SparkSession, base_dir: str, min_matches: int = MIN_MATCHES) -> DataFrame:
    """Plain means of the per-team rates over qualifying teams, and the top scoring rate."""
    return agg.efficiency_summary(agg.team_efficiency(_base(spark, base_dir, *TEAM_COLUMNS), min_matches))


EFFICIENCY_SUMMARY_SQL = f"""
WITH {SIDES}
SELECT count(*) AS teams, avg(scored_per_match) AS mean_scored, avg(conceded_per_match) AS mean_conceded,
       max(scored_per_match) AS max_scored FROM eff
"""


def top_attack(spark: SparkSession, base_dir: str, k: int = TOP_K, min_matches: int = MIN_MATCHES) -> DataFrame:
    """The k qualifying teams with the most goals scored per match."""
    return agg.top_k(agg.team_efficiency(_base(spark, base_dir, *TEAM_COLUMNS), min_matches), "scored_per_match", k, True)


TOP_ATTACK_SQL = f"""
WITH {SIDES}
SELECT CAST(row_number() OVER (ORDER BY scored_per_match DESC, team) AS INTEGER) AS position, team, scored_per_match
FROM eff ORDER BY scored_per_match DESC, team LIMIT 15
"""


def top_defence(spark: SparkSession, base_dir: str, k: int = TOP_K, min_matches: int = MIN_MATCHES) -> DataFrame:
    """The k qualifying teams with the fewest goals conceded per match."""
    return agg.top_k(agg.team_efficiency(_base(spark, base_dir, *TEAM_COLUMNS), min_matches), "conceded_per_match", k, False)


TOP_DEFENCE_SQL = f"""
WITH {SIDES}
SELECT CAST(row_number() OVER (ORDER BY conceded_per_match, team) AS INTEGER) AS position, team, conceded_per_match
FROM eff ORDER BY conceded_per_match, team LIMIT 15
"""


def tournament_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tournament and year: matches, result split, goals and margins."""
    return agg.tournament_summary(_base(spark, base_dir, "date", "tournament", *SCORES))


TOURNAMENT_SUMMARY_SQL = f"""
WITH p AS (SELECT *, home_score IS NOT NULL AND away_score IS NOT NULL AS ok FROM ({CLEAN_CURRENT}))
SELECT tournament, CAST(year(date) AS INTEGER) AS year, count(*) AS matches, count(*) FILTER (WHERE ok) AS played,
       count(*) FILTER (WHERE result = 1) AS home_wins, count(*) FILTER (WHERE result = 0) AS draws,
       count(*) FILTER (WHERE result = 2) AS away_wins,
       CAST(coalesce(sum(home_score + away_score) FILTER (WHERE ok), 0) AS BIGINT) AS goals,
       sum(home_score + away_score) FILTER (WHERE ok) / nullif(count(*) FILTER (WHERE ok), 0) AS mean_goals,
       avg(abs(home_score - away_score)) FILTER (WHERE ok) AS mean_margin
FROM p GROUP BY 1, 2
"""


def head_to_head_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wins, draws and goals between every pair of teams that have met."""
    return agg.head_to_head(_base(spark, base_dir, *TEAM_COLUMNS))


HEAD_TO_HEAD_RECORD_SQL = f"""
WITH p AS (
  SELECT least(home_team, away_team) AS team_1, greatest(home_team, away_team) AS team_2,
         CASE WHEN home_team < away_team THEN home_score ELSE away_score END AS g1,
         CASE WHEN home_team < away_team THEN away_score ELSE home_score END AS g2
  FROM ({CLEAN_CURRENT})
  WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND home_team <> away_team)
SELECT team_1, team_2, count(*) AS played, count(*) FILTER (WHERE g1 > g2) AS wins_1,
       count(*) FILTER (WHERE g1 = g2) AS draws, count(*) FILTER (WHERE g1 < g2) AS wins_2,
       CAST(sum(g1) AS BIGINT) AS goals_1, CAST(sum(g2) AS BIGINT) AS goals_2
FROM p GROUP BY 1, 2
"""


def tournament_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    """League table per tournament and year from played matches."""
    return agg.standings(_base(spark, base_dir, "date", "tournament", *TEAM_COLUMNS))


TOURNAMENT_STANDINGS_SQL = f"""
WITH m AS ({CLEAN_CURRENT}),
s AS (SELECT tournament, date, match_id, 0 AS side, home_team AS team, home_score AS gf, away_score AS ga FROM m
        WHERE home_score IS NOT NULL AND away_score IS NOT NULL
      UNION ALL SELECT tournament, date, match_id, 1, away_team, away_score, home_score FROM m
        WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
g AS (SELECT tournament, CAST(year(date) AS INTEGER) AS year, team, count(*) AS played,
             count(*) FILTER (WHERE gf > ga) AS won, count(*) FILTER (WHERE gf = ga) AS drawn,
             count(*) FILTER (WHERE gf < ga) AS lost, CAST(sum(gf) AS BIGINT) AS goals_for,
             CAST(sum(ga) AS BIGINT) AS goals_against, min((date, match_id, side)) AS first
      FROM s GROUP BY 1, 2, 3)
SELECT tournament, year, team, played, won, drawn, lost, goals_for, goals_against,
       CAST(3 * won + drawn AS BIGINT) AS points,
       CAST(row_number() OVER (PARTITION BY tournament, year ORDER BY 3 * won + drawn DESC, first) AS INTEGER) AS position
FROM g
"""


def _labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.both_scores(_base(spark, base_dir, "match_id", "date", "result", *SCORES)).filter(F.col("date") >= F.lit(fe.FEATURE_START))


def balanced_class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per outcome class over the training period: count and balancing weight."""
    rows = _labelled(spark, base_dir).filter(F.col("date") < F.lit(TRAINING_END))
    return agg.class_weights(rows)


BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT result, count(*) AS rows FROM ({CLEAN_CURRENT})
           WHERE home_score IS NOT NULL AND away_score IS NOT NULL
             AND date >= DATE '1993-01-01' AND date < DATE '2026-06-01' GROUP BY result)
SELECT result, rows, (SELECT sum(rows) FROM c) / (3.0 * rows) AS weight FROM c
"""


def temporal_split(
    spark: SparkSession, base_dir: str, cut: dt.date = DEFAULT_CUT, end: dt.date | None = None
) -> DataFrame:
    """Each labelled match since 1993 assigned to train (before ``cut``) or test."""
    rows = _labelled(spark, base_dir)
    split = F.when(F.col("date") < F.lit(cut), F.lit("train"))
    split = split.when(F.lit(True) if end is None else (F.col("date") < F.lit(end)), F.lit("test"))
    return rows.select("match_id", "date", split.alias("split")).filter(F.col("split").isNotNull())


TEMPORAL_SPLIT_SQL = f"""
SELECT match_id, date, CASE WHEN date < DATE '2024-01-01' THEN 'train' ELSE 'test' END AS split
FROM ({CLEAN_CURRENT})
WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND date >= DATE '1993-01-01'
"""


def form_grid(spark: SparkSession, base_dir: str, width: float = 0.5) -> DataFrame:
    """Match counts by binned form differences and result."""
    base = stage_table(_base(spark, base_dir, "date", "result", *TEAM_COLUMNS), "current_matches")
    m = fe.from_date(base, fe.FEATURE_START)
    rows = fe.attach_sides(m, fe.form_side_table(base), fe.FORM_COLUMNS).select(
        "result",
        (F.col("avg_goals_for_local") - F.col("avg_goals_for_away")).alias("diff_avg_goals_for"),
        (F.col("avg_points_local") - F.col("avg_points_away")).alias("diff_avg_points"),
    )
    return agg.form_grid(rows, width)


FORM_GRID_SQL = f"""
WITH m AS ({CLEAN_CURRENT}), tl AS ({TIMELINE_FROM_M}), form AS ({ROLLING_FORM_FROM_TL}),
day AS ({DAY_FORM_FROM_FORM}),
f AS (SELECT m.result, h.avg_goals_for - a.avg_goals_for AS dx, h.avg_points - a.avg_points AS dy
      FROM m LEFT JOIN day h ON h.team = m.home_team AND h.date = m.date
      LEFT JOIN day a ON a.team = m.away_team AND a.date = m.date
      WHERE m.date >= DATE '1993-01-01')
SELECT CAST(floor(dx / 0.5) AS BIGINT) AS bin_x, CAST(floor(dy / 0.5) AS BIGINT) AS bin_y, result,
       count(*) AS matches
FROM f WHERE result IS NOT NULL AND dx IS NOT NULL AND dy IS NOT NULL GROUP BY 1, 2, 3
"""


def opponent_adjusted_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attack and defence of every team since 1993, allowing for the strength of its opponents."""
    matches = fe.from_date(_base(spark, base_dir, "date", "home_team", "away_team", *SCORES), fe.FEATURE_START)
    matches = played(matches).where("home_team != away_team")
    side = lambda team, other, scored, conceded: F.struct(
        F.col(team).alias("team"), F.col(other).alias("opponent"), F.col(scored).alias("scored"), F.col(conceded).alias("conceded")
    )
    sides = F.array(side("home_team", "away_team", "home_score", "away_score"), side("away_team", "home_team", "away_score", "home_score"))
    return strength.opponent_adjusted(strength.team_pairs(matches.select(F.inline(sides))))
