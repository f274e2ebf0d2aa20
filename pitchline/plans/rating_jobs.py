"""Jobs over the rating sources: ingestion, aliases, as-of features and snapshots.

Each job is a function of ``(spark, base_dir)``; jobs that write tables put
them under the session's work folder (see ``pitchline.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions.text import strip_whitespace
from pitchline.operators.aliases import team_name_map, with_source_names
from pitchline.operators.asof import asof_join
from pitchline.operators.current import current_matches
from pitchline.operators.timeline import TIMELINE_INPUT, team_timeline
from pitchline.plans import features as fe
from pitchline.plans.sql_fragments import (
    CLEAN_CURRENT,
    DAY_FORM_FROM_FORM,
    ELO_ALIASES,
    ELO_PARSED,
    ELO_RATINGS,
    RANKING_ALIASES,
    RANKING_RELEASES,
    ROLLING_FORM_FROM_TL,
    TIMELINE_FROM_M,
    ws,
)
from pitchline.session import path_exists, shuffles_removed, source_tag, work_path
from pitchline.sources import Tables
from pitchline.sources import ingest
from pitchline.sources.freshness import check_inputs, record_inputs
from pitchline.sources.schemas import MATCH_RESULTS
from pitchline.sources.store import VersionedTable
from pitchline.sources.tables import stage_table

# ---------------------------------------------------------------- ingestion


def parse_elo_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating row with its parsed date and whether the text parsed."""
    parsed = ingest.parse_elo(Tables(spark, base_dir).elo_history)
    return parsed.select("date", "elo_date", "parsed", "team", "rating", "change")


PARSE_ELO_DATES_SQL = f"""
SELECT date, elo_date, elo_date IS NOT NULL AS parsed, team, rating, change FROM ({ELO_PARSED})
"""


def ingest_match_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the results feed, quarantine bad rows, write valid rows once each."""
    out = work_path(spark, "ingest", source_tag(base_dir))
    return ingest.ingest_match_results(spark, Tables(spark, base_dir).match_results, out)


INGEST_MATCH_RESULTS_SQL = f"""
SELECT DISTINCT * FROM match_results
WHERE home_team IS NOT NULL AND away_team IS NOT NULL AND {ws('home_team')} <> {ws('away_team')}
  AND coalesce(home_score >= 0, true) AND coalesce(away_score >= 0, true)
"""


def merge_result_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the valid results rows into a table holding one current row per match."""
    valid, _ = ingest.split_results(Tables(spark, base_dir).match_results)
    path = work_path(spark, "tables", f"current_results-{source_tag(base_dir)}")
    table = VersionedTable(spark, path, MATCH_RESULTS)
    return table.merge_latest(valid, ["match_id"], ["loaded_at"])


MERGE_RESULT_UPDATES_SQL = f"""
SELECT * FROM ({INGEST_MATCH_RESULTS_SQL})
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) = 1
"""


def ingest_ranking_releases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stacked ranking files cleaned to one row per team and release day, written as a table."""
    out = work_path(spark, "ingest", source_tag(base_dir))
    return ingest.write_ranking_releases(spark, Tables(spark, base_dir).ranking_history, out)


INGEST_RANKING_RELEASES_SQL = RANKING_RELEASES


def ingest_elo_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating history with parsed dates and clean names, one row per team and day."""
    out = work_path(spark, "ingest", source_tag(base_dir))
    return ingest.write_elo_ratings(spark, Tables(spark, base_dir).elo_history, out)


INGEST_ELO_HISTORY_SQL = ELO_RATINGS

# ---------------------------------------------------------------- as-of per appearance


def _appearances(t: Tables) -> DataFrame:
    """Each team's appearances, computed once for joins that read them twice."""
    timeline = team_timeline(current_matches(t.match_results, TIMELINE_INPUT))
    return stage_table(timeline.select("match_id", "side", "team", "date"), "appearances")


def ranking_asof_nearest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each team appearance with the team's ranking row nearest in time."""
    t = Tables(spark, base_dir)
    rankings = ingest.ranking_rows(t.ranking_history)
    return asof_join(_appearances(t), rankings, "team", "date", "team", "rank_date", ["total_points", "rank"], order=ingest.ranking_order())


APPEARANCES = f"WITH m AS ({CLEAN_CURRENT}), t AS (SELECT match_id, side, team, date FROM ({TIMELINE_FROM_M}))"

RANKING_ASOF_NEAREST_SQL = f"""
{APPEARANCES}, r AS ({RANKING_RELEASES}),
c AS (SELECT t.match_id, t.side, r.rank_date, r.total_points, r.rank,
             row_number() OVER (PARTITION BY t.match_id, t.side ORDER BY abs(r.rank_date - t.date), r.rank_date) AS k
      FROM t JOIN r ON r.team = t.team)
SELECT t.match_id, t.side, t.team, t.date, c.rank_date, c.total_points, c.rank
FROM t LEFT JOIN c ON c.match_id = t.match_id AND c.side = t.side AND c.k = 1
"""


def elo_asof_nearest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each team appearance with the team's rating row nearest in time."""
    t = Tables(spark, base_dir)
    ratings = ingest.elo_rows(t.elo_history)
    return asof_join(_appearances(t), ratings, "team", "date", "team", "elo_date", ["rating", "change"], order=ingest.RATING_ORDER)


ELO_ASOF_NEAREST_SQL = f"""
{APPEARANCES}, e AS ({ELO_RATINGS}),
c AS (SELECT t.match_id, t.side, e.elo_date, e.rating, e.change,
             row_number() OVER (PARTITION BY t.match_id, t.side ORDER BY abs(e.elo_date - t.date), e.elo_date) AS k
      FROM t JOIN e ON e.team = t.team)
SELECT t.match_id, t.side, t.team, t.date, c.elo_date, c.rating, c.change
FROM t LEFT JOIN c ON c.match_id = t.match_id AND c.side = t.side AND c.k = 1
"""


def rating_asof_prior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leak-free: each appearance's latest ranking and rating strictly before the match day."""
    t = Tables(spark, base_dir)
    before = {"direction": "backward", "allow_exact": False}
    appearances = _appearances(t)
    out = asof_join(
        appearances, ingest.ranking_rows(t.ranking_history), "team", "date", "team", "rank_date", ["total_points", "rank"],
        order=ingest.ranking_order(), **before,
    )
    return asof_join(
        out, ingest.elo_rows(t.elo_history), "team", "date", "team", "elo_date", ["rating", "change"],
        order=ingest.RATING_ORDER, counted=appearances, **before,
    )


RATING_ASOF_PRIOR_SQL = f"""
{APPEARANCES}, r AS ({RANKING_RELEASES}), e AS ({ELO_RATINGS}),
cr AS (SELECT t.match_id, t.side, r.rank_date, r.total_points, r.rank,
              row_number() OVER (PARTITION BY t.match_id, t.side ORDER BY r.rank_date DESC) AS k
       FROM t JOIN r ON r.team = t.team AND r.rank_date < t.date),
ce AS (SELECT t.match_id, t.side, e.elo_date, e.rating, e.change,
              row_number() OVER (PARTITION BY t.match_id, t.side ORDER BY e.elo_date DESC) AS k
       FROM t JOIN e ON e.team = t.team AND e.elo_date < t.date)
SELECT t.match_id, t.side, t.team, t.date, cr.rank_date, cr.total_points, cr.rank, ce.elo_date, ce.rating, ce.change
FROM t
LEFT JOIN cr ON cr.match_id = t.match_id AND cr.side = t.side AND cr.k = 1
LEFT JOIN ce ON ce.match_id = t.match_id AND ce.side = t.side AND ce.k = 1
"""

# ---------------------------------------------------------------- aliases


def apply_team_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current match with its team names in the ranking and the elo spelling.

    The alias maps are applied to the distinct team names; the small name
    table is then attached to both sides with a skew-safe lookup join.
    """
    t = Tables(spark, base_dir)
    cur = fe.clean_matches(current_matches(t.match_results, ["home_team", "away_team"])).select(
        "match_id", "home_team", "away_team"
    )
    names = team_name_map(cur.select(F.explode(F.array("home_team", "away_team")).alias("team")), t.team_aliases)
    out = cur
    for col, suffix in (("home_team", "home"), ("away_team", "away")):
        n = names.select(
            F.col("team").alias(col), F.col("ranking_name").alias(f"ranking_{suffix}"), F.col("elo_name").alias(f"elo_{suffix}")
        )
        out = out.join(n, [col], "left")
    return out.select("match_id", "home_team", "away_team", "ranking_home", "ranking_away", "elo_home", "elo_away")


ALIASED_MATCHES = f"""
m AS ({CLEAN_CURRENT}), ra AS ({RANKING_ALIASES}), ea AS ({ELO_ALIASES}),
m1 AS (SELECT m.*, coalesce(r1.name, m.home_team) AS ranking_home, coalesce(r2.name, m.away_team) AS ranking_away
       FROM m LEFT JOIN ra r1 ON r1.alias = m.home_team LEFT JOIN ra r2 ON r2.alias = m.away_team),
m2 AS (SELECT m1.*, coalesce(e1.name, ranking_home) AS elo_home, coalesce(e2.name, ranking_away) AS elo_away
       FROM m1 LEFT JOIN ea e1 ON e1.alias = m1.ranking_home LEFT JOIN ea e2 ON e2.alias = m1.ranking_away)
"""

APPLY_TEAM_ALIASES_SQL = f"""
WITH {ALIASED_MATCHES}
SELECT match_id, home_team, away_team, ranking_home, ranking_away, elo_home, elo_away FROM m2
"""


def unmatched_rating_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team names of matches since 1993 that no rating row carries after aliasing."""
    t = Tables(spark, base_dir)
    cols = ["date", "home_team", "away_team"]
    cur = fe.from_date(fe.clean_matches(current_matches(t.match_results, cols)), fe.FEATURE_START)
    long = cur.select("match_id", "date", F.explode(F.array("home_team", "away_team")).alias("team"))
    names = team_name_map(long, t.team_aliases)
    mapped = long.join(names, ["team"], "left")
    used = mapped.select(
        "match_id", F.inline(F.array(
            F.struct(F.lit("ranking").alias("source"), F.col("ranking_name").alias("team")),
            F.struct(F.lit("elo").alias("source"), F.col("elo_name").alias("team")),
        ))
    )
    known_rank = t.ranking_history.select(F.lit("ranking").alias("source"), strip_whitespace("country_full").alias("team"))
    known_elo = (
        ingest.parse_elo(t.elo_history).filter("parsed")
        .select(F.lit("elo").alias("source"), strip_whitespace("team").alias("team"))
    )
    known = known_rank.unionByName(known_elo).distinct()
    missing = used.join(known, ["source", "team"], "left_anti")
    return missing.groupBy("source", "team").agg(F.count_distinct("match_id").alias("matches"))


UNMATCHED_RATING_NAMES_SQL = f"""
WITH {ALIASED_MATCHES},
used AS (
  SELECT match_id, 'ranking' AS source, ranking_home AS team FROM m2 WHERE date >= DATE '1993-01-01'
  UNION ALL SELECT match_id, 'ranking', ranking_away FROM m2 WHERE date >= DATE '1993-01-01'
  UNION ALL SELECT match_id, 'elo', elo_home FROM m2 WHERE date >= DATE '1993-01-01'
  UNION ALL SELECT match_id, 'elo', elo_away FROM m2 WHERE date >= DATE '1993-01-01'),
known AS (
  SELECT DISTINCT 'ranking' AS source, {ws('country_full')} AS team FROM ranking_history
  UNION SELECT DISTINCT 'elo', {ws('team')} FROM ({ELO_PARSED}) WHERE elo_date IS NOT NULL)
SELECT u.source, u.team, count(DISTINCT u.match_id) AS matches
FROM used u WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.source = u.source AND k.team = u.team)
GROUP BY 1, 2
"""


def suggest_elo_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each team name without a rating history, the rated name that plays on the same days.

    The suggestion has the largest share of common days among the rated names
    that no match uses, ties going to the smaller name. It is NULL where no
    such name has a common day.
    """
    t = Tables(spark, base_dir)
    matches = fe.clean_matches(current_matches(t.match_results, ["date", "home_team", "away_team"]))
    days = fe.team_days(fe.from_date(matches, fe.FEATURE_START))
    names = team_name_map(days, t.team_aliases)
    played = stage_table(days.join(names, "team").select(F.col("elo_name").alias("team"), "date").distinct(), "played_days")
    rated = ingest.parse_elo(t.elo_history).where("parsed").select(strip_whitespace("team").alias("team"), F.col("elo_date").alias("date"))
    rated = stage_table(rated.distinct(), "rated_days")
    unmatched = played.join(rated, "team", "left_anti")
    free = fe.from_date(rated, fe.FEATURE_START).join(played, "team", "left_anti").withColumnRenamed("team", "suggestion")
    match_days = unmatched.groupBy("team").agg(F.count("date").alias("match_days"))
    rated_days = free.groupBy("suggestion").agg(F.count("date").alias("rated_days"))
    shared = unmatched.join(free, "date").groupBy("team", "suggestion").agg(F.count("date").alias("shared_days"))
    pairs = shared.join(match_days, "team").join(rated_days, "suggestion")
    overlap = F.col("shared_days") / (F.col("match_days") + F.col("rated_days") - F.col("shared_days"))
    order = F.struct((-overlap).alias("least"), "suggestion", "shared_days")
    best = pairs.groupBy("team").agg(F.min(order).alias("best"))
    return match_days.join(best, "team", "left").select(
        "team", "best.suggestion", "match_days", F.coalesce("best.shared_days", F.lit(0)).cast("long").alias("shared_days"),
        F.coalesce(-F.col("best.least"), F.lit(0.0)).alias("overlap"),
    )


SUGGEST_ELO_ALIASES_SQL = f"""
WITH {ALIASED_MATCHES},
p AS (SELECT elo_home AS team, date FROM m2 WHERE date >= DATE '1993-01-01'
      UNION SELECT elo_away, date FROM m2 WHERE date >= DATE '1993-01-01'),
e AS (SELECT DISTINCT {ws('team')} AS team, elo_date AS date FROM ({ELO_PARSED}) WHERE elo_date IS NOT NULL),
u AS (SELECT * FROM p WHERE team IS NOT NULL AND team NOT IN (SELECT team FROM e)),
c AS (SELECT * FROM e WHERE date >= DATE '1993-01-01' AND team NOT IN (SELECT team FROM p WHERE team IS NOT NULL)),
nu AS (SELECT team, count(*) AS n FROM u GROUP BY team), nc AS (SELECT team, count(*) AS n FROM c GROUP BY team),
s AS (SELECT u.team, c.team AS suggestion, count(*) AS k FROM u JOIN c ON c.date = u.date GROUP BY 1, 2),
b AS (SELECT s.team, s.suggestion, s.k, s.k / (nu.n + nc.n - s.k) AS overlap
      FROM s JOIN nu ON nu.team = s.team JOIN nc ON nc.team = s.suggestion
      QUALIFY row_number() OVER (PARTITION BY s.team ORDER BY s.k / (nu.n + nc.n - s.k) DESC, s.suggestion) = 1)
SELECT nu.team, b.suggestion, nu.n AS match_days, coalesce(b.k, 0) AS shared_days, coalesce(b.overlap, 0.0) AS overlap
FROM nu LEFT JOIN b ON b.team = nu.team
"""

# ---------------------------------------------------------------- feature steps

#: What a lookup by team and day reads of a match.
TEAM_DAYS = ["match_id", "date", "home_team", "away_team"]


def ranking_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Third feature step: each side's nearest ranking after the ranking alias map."""
    t = Tables(spark, base_dir)
    return fe.ranking_features(fe.base_match_results(t.match_results, TEAM_DAYS), t.ranking_history, t.team_aliases)


RANKING_FEATURES_SQL = f"""
WITH {ALIASED_MATCHES}, r AS ({RANKING_RELEASES}),
s AS (SELECT match_id, 0 AS side, date, ranking_home AS team FROM m2 WHERE date >= DATE '1993-01-01'
      UNION ALL SELECT match_id, 1, date, ranking_away FROM m2 WHERE date >= DATE '1993-01-01'),
c AS (SELECT s.match_id, s.side, r.total_points, r.rank,
             row_number() OVER (PARTITION BY s.match_id, s.side ORDER BY abs(r.rank_date - s.date), r.rank_date) AS k
      FROM s JOIN r ON r.team = s.team)
SELECT m2.match_id, m2.date, m2.ranking_home AS home_team, m2.ranking_away AS away_team,
       h.total_points AS fifa_points_local, h.rank AS ranking_local,
       a.total_points AS fifa_points_away, a.rank AS ranking_away,
       h.total_points - a.total_points AS diff_fifa_points, h.rank - a.rank AS diff_ranking
FROM m2
LEFT JOIN c h ON h.match_id = m2.match_id AND h.side = 0 AND h.k = 1
LEFT JOIN c a ON a.match_id = m2.match_id AND a.side = 1 AND a.k = 1
WHERE m2.date >= DATE '1993-01-01'
"""


def elo_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fourth feature step: each side's nearest rating after both alias maps."""
    t = Tables(spark, base_dir)
    return fe.elo_features(fe.base_match_results(t.match_results, TEAM_DAYS), t.elo_history, t.team_aliases)


ELO_FEATURES_SQL = f"""
WITH {ALIASED_MATCHES}, e AS ({ELO_RATINGS}),
s AS (SELECT match_id, 0 AS side, date, elo_home AS team FROM m2 WHERE date >= DATE '1993-01-01'
      UNION ALL SELECT match_id, 1, date, elo_away FROM m2 WHERE date >= DATE '1993-01-01'),
c AS (SELECT s.match_id, s.side, e.rating, e.change,
             row_number() OVER (PARTITION BY s.match_id, s.side ORDER BY abs(e.elo_date - s.date), e.elo_date) AS k
      FROM s JOIN e ON e.team = s.team)
SELECT m2.match_id, m2.date, m2.elo_home AS home_team, m2.elo_away AS away_team,
       h.rating AS elo_local, h.change AS change_local, a.rating AS elo_away, a.change AS change_away,
       h.rating - a.rating AS diff_elo
FROM m2
LEFT JOIN c h ON h.match_id = m2.match_id AND h.side = 0 AND h.k = 1
LEFT JOIN c a ON a.match_id = m2.match_id AND a.side = 1 AND a.k = 1
WHERE m2.date >= DATE '1993-01-01'
"""


def features_from(spark: SparkSession, base_dir: str, leak_free: bool = False, by_year: bool = False) -> DataFrame:
    """The full feature table of the tables under ``base_dir``."""
    t = Tables(spark, base_dir)
    return fe.build_feature_table(t.match_results, t.ranking_history, t.elo_history, t.team_aliases, leak_free=leak_free, by_year=by_year)


def build_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole feature job, written as a Parquet table partitioned by year.

    Reads of one season or date range prune to its year folders.
    """
    # Rebalanced by year, so that each year gets few files, and a large one several.
    features = features_from(spark, base_dir, by_year=True).withColumn("year", F.year("date"))
    path = _feature_path(spark, base_dir)
    # Chronological files within each year keep Parquet's date statistics
    # tight, so later date-range reads skip most row groups.
    ordered = features.sortWithinPartitions("year", "date", "match_id")
    with shuffles_removed(spark):
        ordered.write.mode("overwrite").partitionBy("year").parquet(path)
    record_inputs(spark, base_dir, path)
    return saved_features(spark, base_dir)


def _feature_path(spark: SparkSession, base_dir: str) -> str:
    return work_path(spark, "tables", f"features-{source_tag(base_dir)}")


def saved_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table that ``build_feature_table`` last wrote for these tables.

    Fails with ``FileNotFoundError`` when there is none, or its write was cut
    short, and with ``OutdatedError`` when the tables changed since.
    """
    path = _feature_path(spark, base_dir)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        raise FileNotFoundError(f"no feature table at {path}; build it first")
    check_inputs(spark, base_dir, path, "the feature table")
    return spark.read.parquet(path).drop("year")


# The feature table in SQL: join-and-rank for the nearest rows, per side.
FEATURE_TABLE_CTES = f"""
{ALIASED_MATCHES},
tl AS ({TIMELINE_FROM_M}), form AS ({ROLLING_FORM_FROM_TL}), day AS ({DAY_FORM_FROM_FORM}),
r AS ({RANKING_RELEASES}), e AS ({ELO_RATINGS}),
s AS (SELECT match_id, 0 AS side, date, home_team AS team, ranking_home AS rname, elo_home AS ename
      FROM m2 WHERE date >= DATE '1993-01-01'
      UNION ALL SELECT match_id, 1, date, away_team, ranking_away, elo_away FROM m2 WHERE date >= DATE '1993-01-01'),
cr AS (SELECT s.match_id, s.side, r.total_points, r.rank,
              row_number() OVER (PARTITION BY s.match_id, s.side ORDER BY abs(r.rank_date - s.date), r.rank_date) AS k
       FROM s JOIN r ON r.team = s.rname),
ce AS (SELECT s.match_id, s.side, e.rating, e.change,
              row_number() OVER (PARTITION BY s.match_id, s.side ORDER BY abs(e.elo_date - s.date), e.elo_date) AS k
       FROM s JOIN e ON e.team = s.ename),
sv AS (SELECT s.*, d.avg_goals_for, d.avg_goals_against, d.avg_points,
              cr.total_points AS fifa_points, cr.rank AS ranking, ce.rating AS elo, ce.change
       FROM s LEFT JOIN day d ON d.team = s.team AND d.date = s.date
       LEFT JOIN cr ON cr.match_id = s.match_id AND cr.side = s.side AND cr.k = 1
       LEFT JOIN ce ON ce.match_id = s.match_id AND ce.side = s.side AND ce.k = 1),
ft AS (
  SELECT m2.match_id, m2.date, m2.elo_home AS home_team, m2.elo_away AS away_team, m2.home_score, m2.away_score,
         m2.result,
         h.avg_goals_for AS avg_goals_for_local, h.avg_goals_against AS avg_goals_against_local,
         h.avg_points AS avg_points_local, a.avg_goals_for AS avg_goals_for_away,
         a.avg_goals_against AS avg_goals_against_away, a.avg_points AS avg_points_away,
         h.fifa_points AS fifa_points_local, h.ranking AS ranking_local,
         a.fifa_points AS fifa_points_away, a.ranking AS ranking_away,
         h.elo AS elo_local, h.change AS change_local, a.elo AS elo_away, a.change AS change_away,
         h.elo - a.elo AS diff_elo, h.avg_goals_for - a.avg_goals_for AS diff_avg_goals_for,
         h.avg_goals_against - a.avg_goals_against AS diff_avg_goals_against,
         h.avg_points - a.avg_points AS diff_avg_points, h.ranking - a.ranking AS diff_ranking,
         h.fifa_points - a.fifa_points AS diff_fifa_points
  FROM m2 JOIN sv h ON h.match_id = m2.match_id AND h.side = 0 JOIN sv a ON a.match_id = m2.match_id AND a.side = 1)
"""


def recent_form_and_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each match since 1993: each side's recent form and nearest ranking in one row."""
    t = Tables(spark, base_dir)
    base = stage_table(fe.base_match_results(t.match_results, ["match_id", *TIMELINE_INPUT, "result"]), "current_matches")
    m = fe.from_date(base, fe.FEATURE_START)
    form = stage_table(fe.from_date(fe.form_side_table(base), fe.FEATURE_START), "team_form")
    side = fe.ranking_side_table(with_source_names(form, t.team_aliases), ingest.ranking_rows(t.ranking_history))
    out = fe.attach_sides(m, side, ["avg_goals_for", "avg_points", "fifa_points"])
    return out.select(
        "match_id",
        "date",
        "home_team",
        "away_team",
        "result",
        "avg_goals_for_local",
        "avg_points_local",
        "avg_goals_for_away",
        "avg_points_away",
        "fifa_points_local",
        "fifa_points_away",
        (F.col("avg_points_local") - F.col("avg_points_away")).alias("diff_avg_points"),
        (F.col("fifa_points_local") - F.col("fifa_points_away")).alias("diff_fifa_points"),
    )


RECENT_FORM_AND_RANKING_SQL = f"""
WITH {FEATURE_TABLE_CTES}
SELECT ft.match_id, ft.date, m2.home_team, m2.away_team, ft.result,
       avg_goals_for_local, avg_points_local, avg_goals_for_away, avg_points_away,
       fifa_points_local, fifa_points_away, diff_avg_points, diff_fifa_points
FROM ft JOIN m2 ON m2.match_id = ft.match_id
"""

# ---------------------------------------------------------------- snapshots and pairs


def latest_team_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each team's own-side values from its last match: only those days are looked up in the rating sources."""
    t = Tables(spark, base_dir)
    matches = stage_table(fe.base_match_results(t.match_results, ["match_id", *TIMELINE_INPUT]), "current_matches")
    last = stage_table(fe.last_appearances(matches, t.team_aliases), "last_matches")
    side = fe.feature_side_table(matches, t.ranking_history, t.elo_history, t.team_aliases, days=last.select(F.col("own_name").alias("team"), "date").distinct())
    values = side.select(F.col("team").alias("own_name"), "date", *fe.SNAPSHOT_VALUES)
    return last.join(values, ["own_name", "date"], "left").select("team", "last_match_id", F.col("date").alias("last_date"), *fe.SNAPSHOT_VALUES)


SNAPSHOT_CTES = f"""
{FEATURE_TABLE_CTES},
sides AS (
  SELECT home_team AS team, match_id, date, 0 AS side, elo_local AS elo, avg_goals_for_local AS avg_goals_for,
         avg_goals_against_local AS avg_goals_against, avg_points_local AS avg_points, ranking_local AS ranking,
         fifa_points_local AS fifa_points, change_local AS change FROM ft
  UNION ALL
  SELECT away_team, match_id, date, 1, elo_away, avg_goals_for_away, avg_goals_against_away, avg_points_away,
         ranking_away, fifa_points_away, change_away FROM ft),
snap AS (
  SELECT team, match_id AS last_match_id, date AS last_date, elo, avg_goals_for, avg_goals_against, avg_points,
         ranking, fifa_points, change
  FROM sides QUALIFY row_number() OVER (PARTITION BY team ORDER BY date DESC, match_id DESC, side DESC) = 1)
"""

LATEST_TEAM_SNAPSHOT_SQL = f"WITH {SNAPSHOT_CTES} SELECT * FROM snap"


def pair_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten model features of each requested pair, in both orientations."""
    t = Tables(spark, base_dir)
    snapshot = fe.latest_team_snapshot(features_from(spark, base_dir))
    return fe.pair_features(t.pair_requests, snapshot)


PAIR_FEATURES_SQL = f"""
WITH {SNAPSHOT_CTES},
req AS (SELECT request_id, any_value({ws('team_a')}) AS ta, any_value({ws('team_b')}) AS tb
        FROM pair_requests GROUP BY request_id),
ok AS (SELECT req.request_id, a.*, b.elo AS b_elo, b.avg_goals_for AS b_gf, b.avg_goals_against AS b_ga,
              b.avg_points AS b_pts, b.ranking AS b_rank, b.fifa_points AS b_fp, b.change AS b_change
       FROM req JOIN snap a ON a.team = req.ta JOIN snap b ON b.team = req.tb WHERE req.ta <> req.tb)
SELECT request_id, 0 AS orientation, elo - b_elo AS diff_elo, avg_goals_for - b_gf AS diff_avg_goals_for,
       avg_goals_against - b_ga AS diff_avg_goals_against, avg_points - b_pts AS diff_avg_points,
       ranking - b_rank AS diff_ranking, fifa_points - b_fp AS diff_fifa_points,
       ranking AS ranking_local, b_rank AS ranking_away, change AS change_local, b_change AS change_away FROM ok
UNION ALL
SELECT request_id, 1, b_elo - elo, b_gf - avg_goals_for, b_ga - avg_goals_against, b_pts - avg_points,
       b_rank - ranking, b_fp - fifa_points, b_rank, ranking, b_change, change FROM ok
"""


def unknown_pair_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested team names with no valid current match, with their request counts."""
    t = Tables(spark, base_dir)
    valid, _ = ingest.split_results(current_matches(t.match_results, TIMELINE_INPUT))
    known = valid.select(F.explode(F.array(strip_whitespace("home_team"), strip_whitespace("away_team"))).alias("team"))
    req = t.pair_requests.select(
        "request_id", F.explode(F.array(strip_whitespace("team_a"), strip_whitespace("team_b"))).alias("team")
    )
    unknown = req.join(known.distinct(), "team", "left_anti")
    return unknown.groupBy("team").agg(F.count_distinct("request_id").alias("requests"))


UNKNOWN_PAIR_TEAMS_SQL = f"""
WITH m AS ({CLEAN_CURRENT}),
known AS (SELECT home_team AS team FROM m WHERE home_team IS NOT NULL AND away_team IS NOT NULL AND home_team <> away_team
            AND coalesce(home_score >= 0, true) AND coalesce(away_score >= 0, true)
          UNION SELECT away_team FROM m WHERE home_team IS NOT NULL AND away_team IS NOT NULL AND home_team <> away_team
            AND coalesce(home_score >= 0, true) AND coalesce(away_score >= 0, true)),
req AS (SELECT request_id, {ws('team_a')} AS team FROM pair_requests UNION ALL
        SELECT request_id, {ws('team_b')} FROM pair_requests)
SELECT team, count(DISTINCT request_id) AS requests FROM req
WHERE team NOT IN (SELECT team FROM known) GROUP BY team
"""


def team_rating_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team and year of the cleaned rating table: first, last, lowest and highest rating.

    Rows without a rating are left out; first and last follow the rating day.
    """
    ratings, _ = ingest.elo_ratings(Tables(spark, base_dir).elo_history)
    r = ratings.filter(F.col("rating").isNotNull())
    out = r.groupBy("team", F.year("elo_date").alias("year")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.min_by("rating", "elo_date").alias("first_rating"),
        F.max_by("rating", "elo_date").alias("last_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    return out.withColumn("net_change", F.col("last_rating") - F.col("first_rating"))


TEAM_RATING_TREND_SQL = f"""
SELECT team, CAST(year(elo_date) AS INTEGER) AS year, count(*) AS ratings,
       arg_min(rating, elo_date) AS first_rating, arg_max(rating, elo_date) AS last_rating,
       min(rating) AS min_rating, max(rating) AS max_rating,
       arg_max(rating, elo_date) - arg_min(rating, elo_date) AS net_change
FROM ({ELO_RATINGS}) WHERE rating IS NOT NULL GROUP BY 1, 2
"""


def upset_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tournament and year: how often the side with fewer ranking points won.

    Rows: played current matches since 1993 whose two sides both have a
    ranking release strictly before the match day (after the ranking alias
    map) with different points. An upset is a win by the side with fewer
    points; a draw is not an upset.
    """
    t = Tables(spark, base_dir)
    base = stage_table(fe.base_match_results(t.match_results, [*TEAM_DAYS, "tournament", "result"]), "current_matches")
    m = fe.from_date(base, fe.FEATURE_START).filter(F.col("result").isNotNull())
    days = fe.team_days(m)
    side = fe.ranking_side_table(
        with_source_names(days, t.team_aliases), ingest.ranking_rows(t.ranking_history), direction="backward", allow_exact=False
    )
    rows = fe.attach_sides(m, side, ["fifa_points"]).filter(
        F.col("fifa_points_local").isNotNull() & F.col("fifa_points_away").isNotNull()
        & (F.col("fifa_points_local") != F.col("fifa_points_away"))
    )
    upset = ((F.col("result") == 1) & (F.col("fifa_points_local") < F.col("fifa_points_away"))) | (
        (F.col("result") == 2) & (F.col("fifa_points_away") < F.col("fifa_points_local"))
    )
    out = rows.groupBy("tournament", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("matches"), F.count(F.when(upset, 1)).alias("upsets")
    )
    return out.withColumn("upset_rate", F.col("upsets") / F.col("matches"))


UPSET_RATE_SQL = f"""
WITH {ALIASED_MATCHES}, r AS ({RANKING_RELEASES}),
s AS (SELECT match_id, 0 AS side, date, ranking_home AS team FROM m2
      UNION ALL SELECT match_id, 1, date, ranking_away FROM m2),
c AS (SELECT s.match_id, s.side, r.total_points,
             row_number() OVER (PARTITION BY s.match_id, s.side ORDER BY r.rank_date DESC) AS k
      FROM s JOIN r ON r.team = s.team AND r.rank_date < s.date),
x AS (SELECT m2.tournament, m2.date, m2.result, h.total_points AS ph, a.total_points AS pa
      FROM m2 JOIN c h ON h.match_id = m2.match_id AND h.side = 0 AND h.k = 1
      JOIN c a ON a.match_id = m2.match_id AND a.side = 1 AND a.k = 1
      WHERE m2.date >= DATE '1993-01-01' AND m2.result IS NOT NULL
        AND h.total_points IS NOT NULL AND a.total_points IS NOT NULL AND h.total_points <> a.total_points)
SELECT tournament, CAST(year(date) AS INTEGER) AS year, count(*) AS matches,
       count(*) FILTER (WHERE (result = 1 AND ph < pa) OR (result = 2 AND pa < ph)) AS upsets,
       count(*) FILTER (WHERE (result = 1 AND ph < pa) OR (result = 2 AND pa < ph)) / count(*) AS upset_rate
FROM x GROUP BY 1, 2
"""


def tournament_field_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tournament and year: how strong the field was before it started.

    Each participant (a team on either side of a current match) takes its
    latest rating strictly before its first match of that tournament and
    year, after both alias maps. Teams without such a rating are left out.
    teams counts the rated participants; mean_rating and sd_rating (sample
    standard deviation, NULL for one team) describe their ratings.
    """
    t = Tables(spark, base_dir)
    cols = ["date", "home_team", "away_team", "tournament"]
    cur = fe.clean_matches(current_matches(t.match_results, cols))
    sides = cur.select("tournament", "date", F.explode(F.array("home_team", "away_team")).alias("team"))
    first = sides.groupBy("tournament", F.year("date").alias("year"), "team").agg(F.min("date").alias("date"))
    mapped = stage_table(with_source_names(first, t.team_aliases), "participants")
    rated = asof_join(
        mapped, ingest.elo_rows(t.elo_history), "elo_name", "date", "team", "elo_date", ["rating"],
        direction="backward", allow_exact=False, order=ingest.RATING_ORDER,
    ).filter(F.col("rating").isNotNull())
    return rated.groupBy("tournament", "year").agg(
        F.count(F.lit(1)).alias("teams"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("sd_rating"),
    )


TOURNAMENT_FIELD_STRENGTH_SQL = f"""
WITH {ALIASED_MATCHES}, e AS ({ELO_RATINGS}),
s AS (SELECT tournament, date, home_team AS team, elo_home AS ename FROM m2
      UNION ALL SELECT tournament, date, away_team, elo_away FROM m2),
f AS (SELECT tournament, CAST(year(date) AS INTEGER) AS year, team, any_value(ename) AS ename, min(date) AS date
      FROM s GROUP BY 1, 2, 3),
r AS (SELECT f.*, e.rating, row_number() OVER (PARTITION BY f.tournament, f.year, f.team ORDER BY e.elo_date DESC) AS k
      FROM f JOIN e ON e.team = f.ename AND e.elo_date < f.date)
SELECT tournament, year, count(*) AS teams, avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating
FROM r WHERE k = 1 AND rating IS NOT NULL GROUP BY 1, 2
"""
