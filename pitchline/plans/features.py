"""The feature job: raw results, rankings and ratings to one feature row per match.

Steps, each usable on its own:

1. ``base_match_results``: current row per match, whitespace-free text,
   outcome label and tournament weight.
2. ``team_form_features``: each side's mean goals for, goals against and
   points over its previous matches, taken before its first match that day.
3. ``ranking_features``: each side's ranking row nearest in time, after the
   ranking alias map.
4. ``elo_features``: each side's rating row nearest in time, after both
   alias maps.

``build_feature_table`` composes them. All per-side values are first
gathered in one table keyed by (team, day); the match table is then joined to
it twice, once per side, instead of once per step and side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.functions.outcomes import match_result, tournament_weight
from pitchline.functions.text import clean_string_columns, strip_whitespace
from pitchline.operators.aliases import team_name_map, with_source_names
from pitchline.operators.asof import asof_join
from pitchline.operators.current import current_matches
from pitchline.operators.timeline import team_day_form, team_timeline
from pitchline.sources.ingest import RATING_ORDER, elo_rows, ranking_order, ranking_rows
from pitchline.sources.tables import stage_table

TEXT_COLUMNS = ["home_team", "away_team", "tournament", "city", "country"]
FEATURE_START = dt.date(1993, 1, 1)
FORM_COLUMNS = ["avg_goals_for", "avg_goals_against", "avg_points"]

# The ten model features, in model order.
FEATURES = [
    "diff_elo",
    "diff_avg_goals_for",
    "diff_avg_goals_against",
    "diff_avg_points",
    "diff_ranking",
    "diff_fifa_points",
    "ranking_local",
    "ranking_away",
    "change_local",
    "change_away",
]


def clean_matches(results: DataFrame) -> DataFrame:
    """Every results row with all whitespace removed from its text columns."""
    return clean_string_columns(results, [c for c in TEXT_COLUMNS if c in results.columns])


BASE_COLUMNS = (
    "match_id", "date", "home_team", "away_team", "home_score", "away_score", "tournament", "city", "country", "neutral", "result",
    "tournament_weight",
)


def base_match_results(results: DataFrame, columns: Sequence[str] = BASE_COLUMNS) -> DataFrame:
    """Current matches with cleaned text, the outcome label and the tournament weight.

    Only what ``columns`` names is read and carried.
    """
    derived = {"result": ("home_score", "away_score"), "tournament_weight": ("tournament",)}
    needed = dict.fromkeys(source for c in columns for source in derived.get(c, (c,)))
    cur = clean_matches(current_matches(results, list(needed)))
    made = {
        "result": lambda: match_result("home_score", "away_score").alias("result"),
        "tournament_weight": lambda: tournament_weight("tournament").alias("tournament_weight"),
    }
    return cur.select(*(made[c]() if c in made else F.col(c) for c in columns))


def from_date(df: DataFrame, since: dt.date | None) -> DataFrame:
    """Rows dated on or after ``since`` (all rows when it is None)."""
    return df if since is None else df.filter(F.col("date") >= F.lit(since))


def team_days(matches: DataFrame) -> DataFrame:
    """Distinct (team, date) pairs over both sides of the matches."""
    sides = F.array(F.col("home_team"), F.col("away_team"))
    return matches.select(F.explode(sides).alias("team"), "date").distinct()


def attach_sides(
    matches: DataFrame, side_table: DataFrame, values: list[str], team_cols=("home_team", "away_team"),
    stage: bool = True,
) -> DataFrame:
    """Join per-(team, date) values onto both sides of each match.

    Value ``v`` becomes ``v_local`` for the home side and ``v_away`` for the
    away side. The side table must hold one row per (team, date). It is read
    twice, once per side, so by default it is staged once as a table rather
    than computed twice.
    """
    side_table = side_table.select("team", "date", *values)
    if stage:
        side_table = stage_table(side_table, "side_values")
    out = matches
    for team_col, suffix in zip(team_cols, ("local", "away")):
        side = side_table.select(
            F.col("team").alias(team_col), F.col("date"), *[F.col(v).alias(f"{v}_{suffix}") for v in values]
        )
        out = out.join(side, on=[team_col, "date"], how="left")
    return out


def _diff(a: str, b: str) -> F.Column:
    return F.col(a) - F.col(b)


def form_side_table(base: DataFrame, n: int = 3) -> DataFrame:
    """Form per (team, date) computed over all matches, earlier years included."""
    return team_day_form(team_timeline(base, clean_names=False), n)


def team_form_features(base: DataFrame, n: int = 3, since: dt.date | None = FEATURE_START) -> DataFrame:
    """Each side's form before the match day, plus home-minus-away differences."""
    form = form_side_table(base, n)
    m = from_date(base, since).select("match_id", "date", "home_team", "away_team")
    out = attach_sides(m, form, FORM_COLUMNS)
    return out.select(
        "match_id",
        "date",
        *[f"{c}_local" for c in FORM_COLUMNS],
        *[f"{c}_away" for c in FORM_COLUMNS],
        *[_diff(f"{c}_local", f"{c}_away").alias(f"diff_{c}") for c in FORM_COLUMNS],
    )


def ranking_side_table(
    days: DataFrame, rankings: DataFrame, direction: str = "nearest", allow_exact: bool = True
) -> DataFrame:
    """Add to (team, date, ranking_name) the ranking row nearest in time (or the latest before)."""
    return asof_join(
        days,
        rankings.select("*", F.col("total_points").alias("fifa_points"), F.col("rank").alias("ranking")),
        left_key="ranking_name",
        left_time="date",
        right_key="team",
        right_time="rank_date",
        values=["fifa_points", "ranking"],
        order=ranking_order(),
        direction=direction,
        allow_exact=allow_exact,
    )


def elo_side_table(
    days: DataFrame, ratings: DataFrame, direction: str = "nearest", allow_exact: bool = True, counted: DataFrame | None = None
) -> DataFrame:
    """Add to (team, date, elo_name) the rating row nearest in time (or the latest before)."""
    return asof_join(
        days,
        ratings.select("*", F.col("rating").alias("elo")),
        left_key="elo_name",
        left_time="date",
        right_key="team",
        right_time="elo_date",
        values=["elo", "change"],
        order=RATING_ORDER,
        direction=direction,
        allow_exact=allow_exact,
        counted=counted,
    )


def ranking_features(
    base: DataFrame, ranking_history: DataFrame, aliases: DataFrame, since: dt.date | None = FEATURE_START
) -> DataFrame:
    """Each side's ranking points and rank from the ranking release nearest in time."""
    m = from_date(base, since).select("match_id", "date", "home_team", "away_team")
    side = ranking_side_table(with_source_names(team_days(m), aliases), ranking_rows(ranking_history))
    side = side.select("team", "date", "ranking_name", "fifa_points", "ranking")
    out = attach_sides(m, side, ["ranking_name", "fifa_points", "ranking"])
    return out.select(
        "match_id",
        "date",
        F.col("ranking_name_local").alias("home_team"),
        F.col("ranking_name_away").alias("away_team"),
        "fifa_points_local",
        "ranking_local",
        "fifa_points_away",
        "ranking_away",
        _diff("fifa_points_local", "fifa_points_away").alias("diff_fifa_points"),
        _diff("ranking_local", "ranking_away").cast("int").alias("diff_ranking"),
    )


def elo_features(
    base: DataFrame, elo_history: DataFrame, aliases: DataFrame, since: dt.date | None = FEATURE_START
) -> DataFrame:
    """Each side's rating and rating change from the rating row nearest in time."""
    m = from_date(base, since).select("match_id", "date", "home_team", "away_team")
    side = elo_side_table(with_source_names(team_days(m), aliases), elo_rows(elo_history)).select("team", "date", "elo_name", "elo", "change")
    out = attach_sides(m, side, ["elo_name", "elo", "change"])
    return out.select(
        "match_id",
        "date",
        F.col("elo_name_local").alias("home_team"),
        F.col("elo_name_away").alias("away_team"),
        "elo_local",
        "change_local",
        "elo_away",
        "change_away",
        _diff("elo_local", "elo_away").alias("diff_elo"),
    )


SIDE_VALUES = ["elo_name", *FORM_COLUMNS, "fifa_points", "ranking", "elo", "change"]


def feature_side_table(
    base: DataFrame, ranking_history: DataFrame, elo_history: DataFrame, aliases: DataFrame,
    n: int = 3, since: dt.date | None = FEATURE_START, leak_free: bool = False, days: DataFrame | None = None,
) -> DataFrame:
    """All per-side values for each (team, date) in ``days``, by default those with a match since ``since``.

    Ratings come from the row nearest in time, which may be after the match;
    with ``leak_free`` they come from the latest row strictly before the
    match day, so no rating can carry the match's own result.
    """
    asof = {"direction": "backward", "allow_exact": False} if leak_free else {}
    form = form_side_table(base, n)
    # Form has a row for each team and day, so that without given days nothing is joined to it.
    side = stage_table(from_date(form, since), "team_form") if days is None else days
    named = with_source_names(side, aliases)
    side = ranking_side_table(named, ranking_rows(ranking_history), **asof)
    side = elo_side_table(side, elo_rows(elo_history), counted=named, **asof)
    return (side if days is None else side.join(form, ["team", "date"], "left")).select("team", "date", *SIDE_VALUES)


def build_feature_table(
    results: DataFrame,
    ranking_history: DataFrame,
    elo_history: DataFrame,
    aliases: DataFrame,
    n: int = 3,
    since: dt.date | None = FEATURE_START,
    leak_free: bool = False,
    by_year: bool = False,
) -> DataFrame:
    """One row per current match since ``since``: labels, weights, form, ratings, differences.

    With ``by_year`` each year's rows lie together, in one part or, when large, in several.

    home_team and away_team hold the names after both alias maps, which is
    how a team is identified in snapshots and pair requests. The current
    matches feed several branches, so they are staged once as a table.
    """
    base = stage_table(base_match_results(results), "current_matches")
    side = feature_side_table(base, ranking_history, elo_history, aliases, n, since, leak_free)
    m = from_date(base, since)
    out = attach_sides(m, side, SIDE_VALUES)
    if by_year:  # moved before the differences are there, which are a quarter of a row
        out = out.withColumn("_year", F.year("date")).hint("rebalance", F.col("_year"))
    return out.select(
        "match_id",
        "date",
        F.col("elo_name_local").alias("home_team"),
        F.col("elo_name_away").alias("away_team"),
        "home_score",
        "away_score",
        "tournament",
        "city",
        "country",
        "neutral",
        "result",
        "tournament_weight",
        *[f"{c}_local" for c in FORM_COLUMNS],
        *[f"{c}_away" for c in FORM_COLUMNS],
        "fifa_points_local",
        "ranking_local",
        "fifa_points_away",
        "ranking_away",
        "elo_local",
        "change_local",
        "elo_away",
        "change_away",
        _diff("elo_local", "elo_away").alias("diff_elo"),
        *[_diff(f"{c}_local", f"{c}_away").alias(f"diff_{c}") for c in FORM_COLUMNS],
        _diff("ranking_local", "ranking_away").cast("int").alias("diff_ranking"),
        _diff("fifa_points_local", "fifa_points_away").alias("diff_fifa_points"),
    )


def last_appearances(base: DataFrame, aliases: DataFrame, since: dt.date | None = FEATURE_START) -> DataFrame:
    """``(team, own_name, date, last_match_id)``: each team's last match under its name after both alias maps, and its own name there."""
    sides = F.posexplode(F.array("home_team", "away_team")).alias("side", "own_name")
    seen = from_date(base, since).select("match_id", "date", sides)
    # Each name's last match first, so that only one row per name is renamed.
    latest = lambda rows, key: rows.groupBy(key).agg(F.max(F.struct("date", "match_id", "side", "own_name")).alias("last"))
    own = latest(seen.withColumn("name", F.col("own_name")), "name").select("last.*")
    names = team_name_map(own.select(F.col("own_name").alias("team")), aliases).select(F.col("team").alias("own_name"), F.col("elo_name").alias("team"))
    return latest(own.join(names, "own_name"), "team").select("team", "last.own_name", "last.date", F.col("last.match_id").alias("last_match_id"))


SNAPSHOT_VALUES = ["elo", "avg_goals_for", "avg_goals_against", "avg_points", "ranking", "fifa_points", "change"]


def latest_team_snapshot(features: DataFrame) -> DataFrame:
    """Each team's own-side values from its last feature row by (date, match_id).

    Planned as ``max_by`` per team after unpivoting the sides, so each map
    task keeps one candidate row per team before the shuffle.
    """
    def side(idx: int, team: str, suffix: str) -> F.Column:
        return F.struct(
            F.col(team).alias("team"),
            F.lit(idx).alias("side"),
            *[F.col(f"{v}_{suffix}").alias(v) for v in SNAPSHOT_VALUES],
        )

    long = features.select(
        "match_id", "date", F.inline(F.array(side(0, "home_team", "local"), side(1, "away_team", "away")))
    )
    vals = F.struct(F.col("match_id").alias("last_match_id"), F.col("date").alias("last_date"), *SNAPSHOT_VALUES)
    best = long.groupBy("team").agg(F.max_by(vals, F.struct("date", "match_id", "side")).alias("_s"))
    return best.select("team", "_s.last_match_id", "_s.last_date", *[f"_s.{v}" for v in SNAPSHOT_VALUES])


def clean_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests with whitespace-free names."""
    return requests.dropDuplicates(["request_id"]).select(
        "request_id",
        strip_whitespace("team_a").alias("team_a"),
        strip_whitespace("team_b").alias("team_b"),
        "n_draws",
    )


def pair_features(requests: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The ten model features for each request in both orientations.

    Orientation 0 puts team_a at home, 1 puts team_b at home. Requests with
    an unknown team, or the same team twice, give no rows.
    """
    req = clean_requests(requests).filter(F.col("team_a") != F.col("team_b"))
    snap_cols = ["team", *SNAPSHOT_VALUES]
    a = snapshot.select(*[F.col(c).alias(f"{c}_a") for c in snap_cols])
    b = snapshot.select(*[F.col(c).alias(f"{c}_b") for c in snap_cols])
    joined = req.join(a.withColumnRenamed("team_a", "_ta"), F.col("team_a") == F.col("_ta"), "inner")
    joined = joined.join(b.withColumnRenamed("team_b", "_tb"), F.col("team_b") == F.col("_tb"), "inner")

    def orient(idx: int, h: str, a_: str) -> F.Column:
        return F.struct(
            F.lit(idx).alias("orientation"),
            (F.col(f"elo_{h}") - F.col(f"elo_{a_}")).alias("diff_elo"),
            (F.col(f"avg_goals_for_{h}") - F.col(f"avg_goals_for_{a_}")).alias("diff_avg_goals_for"),
            (F.col(f"avg_goals_against_{h}") - F.col(f"avg_goals_against_{a_}")).alias("diff_avg_goals_against"),
            (F.col(f"avg_points_{h}") - F.col(f"avg_points_{a_}")).alias("diff_avg_points"),
            (F.col(f"ranking_{h}") - F.col(f"ranking_{a_}")).cast("int").alias("diff_ranking"),
            (F.col(f"fifa_points_{h}") - F.col(f"fifa_points_{a_}")).alias("diff_fifa_points"),
            F.col(f"ranking_{h}").alias("ranking_local"),
            F.col(f"ranking_{a_}").alias("ranking_away"),
            F.col(f"change_{h}").alias("change_local"),
            F.col(f"change_{a_}").alias("change_away"),
        )

    return joined.select("request_id", F.inline(F.array(orient(0, "a", "b"), orient(1, "b", "a"))))
