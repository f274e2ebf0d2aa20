"""Laws the jobs must keep: partition independence, exact blocking, simulation error bounds."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import rows_of_spark
from pitchline.operators import timeline as tl
from pitchline.operators.sequence import keyed_sequence, over_history, over_previous_rows
from pitchline.plans import forecast_jobs, match_jobs, summary_jobs
from pitchline.sources import Tables


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of_spark(match_jobs.team_day_form(spark, small_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = rows_of_spark(match_jobs.team_day_form(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_blocked_windows_equal_plain_windows(spark, sf_dir):
    """Tiny blocks force many block edges; the result must equal one plain window per team."""
    timeline = match_jobs.team_timeline(spark, sf_dir)
    seq = keyed_sequence(timeline, ["team"], "date", ["date", "match_id", "side"], seq_col="s")
    blocked = over_previous_rows(seq, ["team"], "s", 3, {"f": lambda w: F.avg("goals_for").over(w)}, block=5)
    plain_w = Window.partitionBy("team").orderBy("date", "match_id", "side").rowsBetween(-3, -1)
    plain = timeline.withColumn("f", F.avg("goals_for").over(plain_w))
    assert rows_of_spark(blocked.select("match_id", "side", "f")) == rows_of_spark(plain.select("match_id", "side", "f"))
    seq_plain = timeline.withColumn(
        "s", F.row_number().over(Window.partitionBy("team").orderBy("date", "match_id", "side")).cast("long")
    )
    assert rows_of_spark(seq.select("match_id", "side", "s")) == rows_of_spark(seq_plain.select("match_id", "side", "s"))


def test_own_score_never_changes_own_form(spark):
    # Made-up matches for the test: team A plays five times, then its third score changes.
    rows = [(i, dt.date(2000, 1, i), "A", f"T{i}", i % 3, 1, dt.datetime(2000, 2, 1)) for i in range(1, 6)]
    schema = "match_id long, date date, home_team string, away_team string, home_score int, away_score int, loaded_at timestamp"
    df = spark.createDataFrame(rows, schema)
    changed = df.withColumn("home_score", F.when(F.col("match_id") == 3, 9).otherwise(F.col("home_score")))
    a = tl.team_rolling_form(tl.team_timeline(df)).filter("match_id = 3").select("avg_goals_for", "avg_points").first()
    b = tl.team_rolling_form(tl.team_timeline(changed)).filter("match_id = 3").select("avg_goals_for", "avg_points").first()
    assert a == b


def test_head_to_head_law(spark, sf_dir):
    bad = summary_jobs.head_to_head_record(spark, sf_dir).filter("wins_1 + draws + wins_2 != played").count()
    assert bad == 0


def test_confusion_cells_sum_to_rows(spark, sf_dir):
    cells = {r.provider: r.n for r in forecast_jobs.confusion_matrix(spark, sf_dir).groupBy("provider").agg(
        F.sum("matches").alias("n")).collect()}
    rows = {r.provider: r.matches for r in forecast_jobs.forecast_accuracy(spark, sf_dir).collect()}
    assert cells == rows


def test_sample_outcomes_repeatable_and_within_bounds(spark, sf_dir):
    a = forecast_jobs.sample_outcomes(spark, sf_dir, n=400, seed=7)
    b = forecast_jobs.sample_outcomes(spark, sf_dir, n=400, seed=7).repartition(5)
    assert rows_of_spark(a.filter("match_id % 50 = 0")) == rows_of_spark(b.filter("match_id % 50 = 0"))
    probs = forecast_jobs.usable_forecasts(Tables(spark, sf_dir).match_forecasts, "house_model")
    counts = a.groupBy("match_id").agg(*[F.count(F.when(F.col("outcome") == k, 1)).alias(f"c{k}") for k in range(3)])
    joined = counts.join(probs, "match_id").select("c0", "c1", "c2", "p_draw", "p_home", "p_away").collect()
    assert joined
    for r in joined:
        for c, p in ((r.c0, r.p_draw), (r.c1, r.p_home), (r.c2, r.p_away)):
            assert abs(c - 400 * p) <= 5 * math.sqrt(400 * p * (1 - p)) + 1


def test_outcome_frequencies_sum_to_n(spark, small_dir):
    freq = forecast_jobs.outcome_frequencies(spark, small_dir)
    sums = freq.groupBy("match_id").agg(F.sum("draws").alias("n")).filter("n != 10000").count()
    assert sums == 0


def _exact_qualification(fixtures, teams):
    """Brute force over every combination of fixture outcomes in each group."""
    by_group = defaultdict(list)
    for f in fixtures:
        by_group[f["group_name"]].append(f)
    first = {}
    for f in sorted(fixtures, key=lambda f: (f["date"], f["match_id"])):
        first.setdefault(f["home_team"], (f["date"], f["match_id"], 0))
        first.setdefault(f["away_team"], (f["date"], f["match_id"], 1))
    out = {}
    for group, members in teams.items():
        fx = by_group.get(group, [])
        prob = defaultdict(float)
        for outcomes in itertools.product(range(3), repeat=len(fx)):
            p = 1.0
            pts = defaultdict(int)
            for f, o in zip(fx, outcomes):
                p *= (f["p_draw"], f["p_home"], f["p_away"])[o]
                if o == 0:
                    pts[f["home_team"]] += 1
                    pts[f["away_team"]] += 1
                else:
                    pts[f["home_team"] if o == 1 else f["away_team"]] += 3
            far = (dt.date.max, 0, 0)
            order = sorted(members, key=lambda t: (-pts[t], first.get(t, far), t))
            for t in order[:2]:
                prob[t] += p
        for t in members:
            out[(group, t)] = 100.0 * prob[t]
    return out


def test_entry_runs_on_smallest_tables(spark, small_dir):
    from pitchline.plans import rating_jobs

    df = rating_jobs.recent_form_and_ranking(spark, small_dir)
    assert df.count() > 0
    assert os.path.isdir(small_dir)


def test_prior_ratings_ignore_later_rows(spark, small_dir):
    """Changing any rating on or after a match's day never changes that match's leak-free row."""
    from pitchline.operators.asof import asof_join
    from pitchline.sources.ingest import elo_ratings

    t = Tables(spark, small_dir)
    apps = tl.team_timeline(t.match_results).select("match_id", "side", "team", "date")
    ratings, _ = elo_ratings(t.elo_history)
    cut = dt.date(2010, 1, 1)
    shifted = ratings.withColumn("rating", F.when(F.col("elo_date") >= F.lit(cut), F.col("rating") + 500).otherwise(F.col("rating")))
    args = dict(direction="backward", allow_exact=False)
    a = asof_join(apps.filter(F.col("date") <= F.lit(cut)), ratings, "team", "date", "team", "elo_date", ["rating"], **args)
    b = asof_join(apps.filter(F.col("date") <= F.lit(cut)), shifted, "team", "date", "team", "elo_date", ["rating"], **args)
    assert rows_of_spark(a) == rows_of_spark(b)


def test_rolling_form_with_one_team_holding_a_third_of_rows(spark):
    # Made-up timeline: team H plays in a third of all appearances, many times a day.
    rows = spark.range(30000).select(
        F.col("id").alias("match_id"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.lit(1)).alias("side"),
        F.date_add(F.lit(dt.date(2000, 1, 1)), (F.col("id") / 100).cast("int")).alias("date"),
        F.when(F.col("id") % 3 == 0, F.lit("H")).otherwise(F.concat(F.lit("T"), (F.col("id") % 97).cast("string"))).alias("team"),
        (F.col("id") % 5).cast("int").alias("goals_for"),
    )
    seq = keyed_sequence(rows, ["team"], "date", ["date", "match_id", "side"], seq_col="s")
    blocked = over_previous_rows(seq, ["team"], "s", 3, {"f": lambda w: F.avg("goals_for").over(w)}, block=256)
    plain_w = Window.partitionBy("team").orderBy("date", "match_id", "side").rowsBetween(-3, -1)
    plain = rows.withColumn("f", F.avg("goals_for").over(plain_w))
    assert rows_of_spark(blocked.select("match_id", "f")) == rows_of_spark(plain.select("match_id", "f"))
    hot_blocks = seq.filter("team = 'H'").select(F.floor((F.col("s") - 1) / 256)).distinct().count()
    assert hot_blocks >= 39


def test_history_is_the_same_for_busy_and_other_keys(spark):
    # Made-up timeline: team H plays every other match, and some rows name no team.
    rows = spark.range(3000).select(
        F.col("id").alias("match_id"),
        F.date_add(F.lit(dt.date(2000, 1, 1)), (F.col("id") / 10).cast("int")).alias("date"),
        F.when(F.col("id") % 2 == 0, F.lit("H")).when(F.col("id") % 7 > 0, F.concat(F.lit("T"), (F.col("id") % 97).cast("string"))).alias("team"),
        (F.col("id") % 5).cast("int").alias("goals_for"),
    )
    means = {"f": lambda w: F.avg("goals_for").over(w)}
    some, all_cut, none_cut = (
        rows_of_spark(over_history(rows, "team", "date", ["date", "match_id"], 3, means, busy_rows=busy)) for busy in (500, 0, 10_000)
    )
    assert len(some) == 3000
    assert some == all_cut == none_cut


def test_team_matches_named_team_equals_default(spark, small_dir):
    busiest = match_jobs.hot_team(match_jobs.team_timeline(spark, small_dir)).first().team
    default = match_jobs.team_matches(spark, small_dir)
    named = match_jobs.team_matches(spark, small_dir, team=f" {busiest}\t")
    assert rows_of_spark(named) == rows_of_spark(default)
    assert default.count() > 0


def test_sequence_keeps_rows_without_a_team(spark):
    rows = spark.createDataFrame([(None, 1, 1), (None, 2, 2), ("A", 1, 3)], "team string, day int, id int")
    out = keyed_sequence(rows, ["team"], "day", ["day", "id"], seq_col="s").select("team", "id", "s").collect()
    assert sorted((r.id, r.s, r.team) for r in out) == [(1, 1, None), (2, 2, None), (3, 1, "A")]


def test_scoring_without_a_saved_model_fails(spark, tmp_path):
    from pitchline.plans import model_jobs

    with pytest.raises(FileNotFoundError):
        model_jobs.score_fixtures(spark, str(tmp_path))
