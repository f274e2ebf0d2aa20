"""Team timelines and rolling form.

A match table has one row per match with paired home and away columns; the
team timeline has two rows per match, one per side, seen from that side.
Form values are means over a team's previous appearances in the explicit
order (date, match_id, side), home side 0 first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.functions.outcomes import match_result, result_points
from pitchline.functions.text import strip_whitespace
from pitchline.operators.numbering import numbered
from pitchline.operators.sequence import over_history, over_previous_rows

FORM_VALUES = ("goals_for", "goals_against", "points")
# Match columns a timeline reads besides match_id.
TIMELINE_INPUT = ["date", "home_team", "away_team", "home_score", "away_score"]
APPEARANCE_ORDER = ("date", "match_id", "side")


def team_timeline(matches: DataFrame, clean_names: bool = True) -> DataFrame:
    """Two rows per match: side 0 home, side 1 away.

    Columns: match_id, side, date, team, goals_for, goals_against, result,
    points. Built with one ``inline`` over the match rows, so the match table
    is scanned once and not shuffled.
    """
    home = F.col("home_team")
    away = F.col("away_team")
    if clean_names:
        home, away = strip_whitespace(home), strip_whitespace(away)
    result = match_result("home_score", "away_score")
    sides = F.array(
        F.struct(
            F.lit(0).alias("side"),
            home.alias("team"),
            F.col("home_score").alias("goals_for"),
            F.col("away_score").alias("goals_against"),
        ),
        F.struct(
            F.lit(1).alias("side"),
            away.alias("team"),
            F.col("away_score").alias("goals_for"),
            F.col("home_score").alias("goals_against"),
        ),
    )
    out = matches.select("match_id", "date", result.alias("result"), F.inline(sides))
    out = out.withColumn("points", result_points("result", "side"))
    return out.select("match_id", "side", "date", "team", "goals_for", "goals_against", "result", "points")


def _over_appearances(timeline: DataFrame, n: int, exprs: dict) -> DataFrame:
    """``exprs`` over each team's previous ``n`` appearances in (date, match_id, side) order.

    ``team_seq`` numbers the team's appearances, ``day_rank`` those within one day.
    """
    return over_history(timeline, "team", "date", list(APPEARANCE_ORDER), n, exprs, seq_col="team_seq", bucket_rank_col="day_rank")


def _with_previous(timeline: DataFrame) -> DataFrame:
    exprs = {f"prev_{v}": (lambda w, v=v: F.first(v).over(w)) for v in FORM_VALUES}
    return _over_appearances(timeline, 1, exprs)


def team_previous_match(timeline: DataFrame) -> DataFrame:
    """Goals for, goals against and points of each team's previous appearance."""
    out = _with_previous(timeline)
    return out.select("match_id", "side", "team", *[f"prev_{v}" for v in FORM_VALUES])


def team_rolling_form(timeline: DataFrame, n: int = 3) -> DataFrame:
    """Mean of the non-NULL values over each team's previous ``n`` appearances.

    The current appearance is excluded, so a match's own score never feeds
    its own form. Keeps every timeline column and adds avg_goals_for,
    avg_goals_against, avg_points and team_seq.
    """
    exprs = {f"avg_{v}": (lambda w, v=v: F.avg(v).over(w)) for v in FORM_VALUES}
    return _over_appearances(timeline, n, exprs)


def rolling_form_global(timeline: DataFrame, n: int = 3) -> DataFrame:
    """Form as a plain shifted rolling mean over the whole timeline, mixing teams.

    Each appearance first takes its team's previous values; those are then
    averaged over the current row and the ``n - 1`` rows before it in the
    global (date, match_id, side) order, whatever their team.
    """
    prev = _with_previous(timeline).select("match_id", "side", "date", "team", *[f"prev_{v}" for v in FORM_VALUES])
    seq = numbered(prev, APPEARANCE_ORDER, "global_seq")
    exprs = {f"avg_{v}": (lambda w, v=v: F.avg(f"prev_{v}").over(w)) for v in FORM_VALUES}
    out = over_previous_rows(seq, [], "global_seq", n, exprs, include_current=True)
    return out.select("match_id", "side", "team", *[f"avg_{v}" for v in FORM_VALUES])


def team_day_form(timeline: DataFrame, n: int = 3) -> DataFrame:
    """One form row per (team, date): the form before the team's first match that day.

    The first appearance of a day is the one ranked 1 within that day, so no
    further grouping or shuffle is needed.
    """
    form = team_rolling_form(timeline, n).filter(F.col("day_rank") == 1)
    return form.select("team", "date", *[f"avg_{v}" for v in FORM_VALUES])
