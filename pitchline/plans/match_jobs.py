"""Jobs over the results feed: cleaning, labels, timelines and form.

Each job is a function of ``(spark, base_dir)`` that reads the tables under
``base_dir`` and returns a DataFrame. The ``*_SQL`` constants state the same
results in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions.outcomes import match_result, result_points, tournament_weight
from pitchline.functions.text import strip_whitespace, trim_whitespace
from pitchline.operators import timeline as tl
from pitchline.operators.current import current_matches
from pitchline.operators.sequence import keyed_sequence
from pitchline.plans import features as fe
from pitchline.plans.sql_fragments import (
    CLEAN_CURRENT,
    CURRENT_MATCHES,
    DAY_FORM_FROM_FORM,
    RESULT_EXPR,
    ROLLING_FORM_FROM_TL,
    TIMELINE_FROM_M,
    trim_ws,
    ws,
)
from pitchline.sources import Tables
from pitchline.sources.tables import stage_table

DEFAULT_TOURNAMENT = "FIFAWorldCup"


def clean_text_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every results row with all whitespace removed from its text columns."""
    return fe.clean_matches(Tables(spark, base_dir).match_results)


CLEAN_TEXT_COLUMNS_SQL = f"""
SELECT match_id, date, {ws('home_team')} AS home_team, {ws('away_team')} AS away_team, home_score, away_score,
       {ws('tournament')} AS tournament, {ws('city')} AS city, {ws('country')} AS country, neutral, loaded_at
FROM match_results
"""


def trim_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair requests with whitespace trimmed from both ends of the team names."""
    req = Tables(spark, base_dir).pair_requests
    return req.withColumns({"team_a": trim_whitespace("team_a"), "team_b": trim_whitespace("team_b")})


TRIM_NAMES_SQL = f"""
SELECT request_id, requested_at, {trim_ws('team_a')} AS team_a, {trim_ws('team_b')} AS team_b, n_draws
FROM pair_requests
"""


def match_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome label and each side's points for every current match."""
    cur = current_matches(Tables(spark, base_dir).match_results, ["home_score", "away_score"])
    out = cur.select("match_id", "home_score", "away_score", match_result("home_score", "away_score").alias("result"))
    return out.withColumns({"points_home": result_points("result", 0), "points_away": result_points("result", 1)})


MATCH_LABELS_SQL = f"""
WITH c AS (SELECT match_id, home_score, away_score, {RESULT_EXPR} AS result FROM ({CURRENT_MATCHES}))
SELECT *, CASE WHEN result IS NULL THEN NULL WHEN result = 0 THEN 1 WHEN result = 1 THEN 3 ELSE 0 END AS points_home,
          CASE WHEN result IS NULL THEN NULL WHEN result = 0 THEN 1 WHEN result = 2 THEN 3 ELSE 0 END AS points_away
FROM c
"""


def tournament_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight of each distinct cleaned tournament name and its current match count."""
    results = Tables(spark, base_dir).match_results
    names = results.select(strip_whitespace("tournament").alias("tournament")).distinct()
    counts = (
        current_matches(results, ["tournament"])
        .select(strip_whitespace("tournament").alias("t"), "match_id")
        .groupBy("t")
        .agg(F.count_distinct("match_id").alias("matches"))
    )
    joined = names.join(counts, names["tournament"].eqNullSafe(counts["t"]), "left")
    return joined.select(
        "tournament",
        tournament_weight("tournament").alias("weight"),
        F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
    )


WEIGHT_SQL_EXPR = """CASE
    WHEN contains(t, 'FIFAWorldCup') AND NOT contains(t, 'FIFAWorldCupqualification') THEN 4.0
    WHEN contains(t, 'CopaAmérica') OR (contains(t, 'UEFAEuro') AND NOT contains(t, 'qualification')) THEN 3.0
    WHEN contains(t, 'FIFAWorldCupqualification') OR contains(t, 'nationsleague') OR contains(t, 'confederations') THEN 2.0
    WHEN contains(t, 'Friendly') THEN 1.0
    ELSE 1.5 END"""

TOURNAMENT_WEIGHTS_SQL = f"""
WITH names AS (SELECT DISTINCT {ws('tournament')} AS t FROM match_results),
cnt AS (SELECT {ws('tournament')} AS t, count(DISTINCT match_id) AS n FROM ({CURRENT_MATCHES}) GROUP BY 1)
SELECT names.t AS tournament, {WEIGHT_SQL_EXPR.replace('t,', 'names.t,')} AS weight,
       CAST(coalesce(cnt.n, 0) AS BIGINT) AS matches
FROM names LEFT JOIN cnt ON names.t IS NOT DISTINCT FROM cnt.t
"""


def _timeline(spark: SparkSession, base_dir: str, staged: bool = False) -> DataFrame:
    """Team timeline of the current matches; staged when several branches read it."""
    cur = current_matches(Tables(spark, base_dir).match_results, tl.TIMELINE_INPUT)
    return tl.team_timeline(stage_table(cur, "current_matches") if staged else cur)


def team_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two rows per current match, one per side, from that side's view."""
    return _timeline(spark, base_dir)


TEAM_TIMELINE_SQL = f"""
WITH m AS ({CLEAN_CURRENT})
SELECT match_id, side, date, team, goals_for, goals_against, result, points FROM ({TIMELINE_FROM_M})
"""


def team_previous_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each appearance with the values of the same team's previous appearance."""
    return tl.team_previous_match(_timeline(spark, base_dir, staged=True))


TEAM_PREVIOUS_MATCH_SQL = f"""
WITH m AS ({CLEAN_CURRENT}), t AS ({TIMELINE_FROM_M})
SELECT match_id, side, team,
       lag(goals_for) OVER w AS prev_goals_for, lag(goals_against) OVER w AS prev_goals_against,
       lag(points) OVER w AS prev_points
FROM t WINDOW w AS (PARTITION BY team ORDER BY date, match_id, side)
"""


def team_rolling_form(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Mean goals for, against and points over each team's previous ``n`` appearances."""
    form = tl.team_rolling_form(_timeline(spark, base_dir, staged=True), n)
    return form.select("match_id", "side", "team", "avg_goals_for", "avg_goals_against", "avg_points")


TEAM_ROLLING_FORM_SQL = f"""
WITH m AS ({CLEAN_CURRENT}), tl AS ({TIMELINE_FROM_M}), form AS ({ROLLING_FORM_FROM_TL})
SELECT match_id, side, team, avg_goals_for, avg_goals_against, avg_points FROM form
"""


def rolling_form_global(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Previous-appearance values averaged over the last ``n`` rows of the whole timeline."""
    return tl.rolling_form_global(_timeline(spark, base_dir, staged=True), n)


ROLLING_FORM_GLOBAL_SQL = f"""
WITH m AS ({CLEAN_CURRENT}), t AS ({TIMELINE_FROM_M}),
p AS (
  SELECT *, lag(goals_for) OVER w AS pg, lag(goals_against) OVER w AS pa, lag(points) OVER w AS pp
  FROM t WINDOW w AS (PARTITION BY team ORDER BY date, match_id, side))
SELECT match_id, side, team, avg(pg) OVER g AS avg_goals_for, avg(pa) OVER g AS avg_goals_against,
       avg(pp) OVER g AS avg_points
FROM p WINDOW g AS (ORDER BY date, match_id, side ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def team_day_form(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """One form row per team and day: the form before the team's first match that day."""
    return tl.team_day_form(_timeline(spark, base_dir, staged=True), n)


TEAM_DAY_FORM_SQL = f"""
WITH m AS ({CLEAN_CURRENT}), tl AS ({TIMELINE_FROM_M}), form AS ({ROLLING_FORM_FROM_TL})
{DAY_FORM_FROM_FORM}
"""


def base_match_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current matches with cleaned text, outcome label and tournament weight."""
    return fe.base_match_results(Tables(spark, base_dir).match_results)


BASE_MATCH_RESULTS_SQL = f"""
SELECT match_id, date, home_team, away_team, home_score, away_score, tournament, city, country, neutral, result,
       {WEIGHT_SQL_EXPR.replace('(t,', '(tournament,')} AS tournament_weight
FROM ({CLEAN_CURRENT})
"""


def team_form_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each side's form over its previous three matches, and the differences, since 1993."""
    matches = fe.base_match_results(Tables(spark, base_dir).match_results, ["match_id", *tl.TIMELINE_INPUT])
    return fe.team_form_features(stage_table(matches, "current_matches"))


TEAM_FORM_FEATURES_SQL = f"""
WITH m AS ({CLEAN_CURRENT}), tl AS ({TIMELINE_FROM_M}), form AS ({ROLLING_FORM_FROM_TL}),
day AS ({DAY_FORM_FROM_FORM})
SELECT m.match_id, m.date,
       h.avg_goals_for AS avg_goals_for_local, h.avg_goals_against AS avg_goals_against_local,
       h.avg_points AS avg_points_local,
       a.avg_goals_for AS avg_goals_for_away, a.avg_goals_against AS avg_goals_against_away,
       a.avg_points AS avg_points_away,
       h.avg_goals_for - a.avg_goals_for AS diff_avg_goals_for,
       h.avg_goals_against - a.avg_goals_against AS diff_avg_goals_against,
       h.avg_points - a.avg_points AS diff_avg_points
FROM m
LEFT JOIN day h ON h.team = m.home_team AND h.date = m.date
LEFT JOIN day a ON a.team = m.away_team AND a.date = m.date
WHERE m.date >= DATE '1993-01-01'
"""


def distinct_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every participating team, numbered by its first appearance."""
    timeline = _timeline(spark, base_dir)
    first = timeline.groupBy("team").agg(
        F.min(F.struct("date", "match_id", "side")).alias("_f"),
        F.count_distinct("match_id").alias("matches"),
    )
    first = first.select(
        "team",
        F.col("_f.date").alias("first_date"),
        F.col("_f.match_id").alias("first_match_id"),
        F.col("_f.side").alias("_side"),
        "matches",
    )
    numbered = keyed_sequence(first, [], "first_date", ["first_date", "first_match_id", "_side"], seq_col="seq")
    return numbered.select("team", "seq", "first_match_id", "first_date", "matches")


DISTINCT_TEAMS_SQL = f"""
WITH m AS ({CLEAN_CURRENT}), t AS ({TIMELINE_FROM_M}),
f AS (
  SELECT team, arg_min(match_id, (date, match_id, side)) AS first_match_id, min(date) AS first_date,
         min((date, match_id, side)) AS k, count(DISTINCT match_id) AS matches
  FROM t GROUP BY team)
SELECT team, row_number() OVER (ORDER BY k) AS seq, first_match_id, first_date, matches FROM f
"""


def hot_team(timeline: DataFrame) -> DataFrame:
    """One-row table: the team with the most appearances, ties by name."""
    counts = timeline.groupBy("team").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("team")).limit(1).select("team")


def team_matches(spark: SparkSession, base_dir: str, team: str | None = None) -> DataFrame:
    """All current matches of one team, from its view; by default the busiest team."""
    cur = fe.clean_matches(current_matches(Tables(spark, base_dir).match_results, tl.TIMELINE_INPUT))
    views = F.array(
        F.struct(F.lit(0).alias("side"), F.col("home_team").alias("team"), F.col("away_team").alias("opponent"),
                 F.col("home_score").alias("goals_for"), F.col("away_score").alias("goals_against")),
        F.struct(F.lit(1).alias("side"), F.col("away_team").alias("team"), F.col("home_team").alias("opponent"),
                 F.col("away_score").alias("goals_for"), F.col("home_score").alias("goals_against")),
    )
    sides = cur.select("match_id", "date", F.inline(views))
    if team is None:
        chosen = hot_team(sides)
    else:
        chosen = spark.range(1).select(strip_whitespace(F.lit(team)).alias("team"))
    # The chosen table has exactly one row, so broadcasting it is bounded.
    mine = sides.join(F.broadcast(chosen), "team", "left_semi")
    view = F.struct("side", "date", "opponent", "goals_for", "goals_against")
    first = mine.groupBy("match_id").agg(F.min_by(view, F.col("side")).alias("_v"))
    return first.select(
        "match_id",
        F.col("_v.date").alias("date"),
        (F.col("_v.side") == 0).alias("is_home"),
        F.col("_v.opponent").alias("opponent"),
        F.col("_v.goals_for").alias("goals_for"),
        F.col("_v.goals_against").alias("goals_against"),
    )


TEAM_MATCHES_SQL = f"""
WITH m AS ({CLEAN_CURRENT}), t AS ({TIMELINE_FROM_M}),
hot AS (SELECT team FROM t GROUP BY team ORDER BY count(*) DESC, team LIMIT 1),
mine AS (SELECT * FROM t WHERE team IN (SELECT team FROM hot)
         QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY side) = 1)
SELECT mine.match_id, mine.date, mine.side = 0 AS is_home, o.team AS opponent, mine.goals_for, mine.goals_against
FROM mine JOIN t o ON o.match_id = mine.match_id AND o.side <> mine.side
"""


def tournament_matches(spark: SparkSession, base_dir: str, tournament: str = DEFAULT_TOURNAMENT) -> DataFrame:
    """All current matches of one tournament, names without whitespace."""
    base = fe.base_match_results(Tables(spark, base_dir).match_results, ["match_id", "tournament", *tl.TIMELINE_INPUT])
    return base.filter(F.col("tournament") == strip_whitespace(F.lit(tournament))).select(
        "match_id", "date", "home_team", "away_team", "home_score", "away_score"
    )


TOURNAMENT_MATCHES_SQL = f"""
SELECT match_id, date, home_team, away_team, home_score, away_score
FROM ({CLEAN_CURRENT}) WHERE tournament = 'FIFAWorldCup'
"""
