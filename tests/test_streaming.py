"""Streaming jobs over delivery files the tests write themselves."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from conftest import rows_of_spark
from pitchline.operators.current import latest_per_key
from pitchline.sources.ingest import split_results
from pitchline.sources.schemas import ELO_HISTORY, MATCH_RESULTS
from pitchline.streaming import jobs

T0 = dt.datetime(2026, 1, 1)


def _results(spark, rows):
    return spark.createDataFrame(rows, MATCH_RESULTS)


def _row(mid, day, home, away, hs, as_, hours):
    return (mid, dt.date(2025, 1, day), home, away, hs, as_, "Friendly", "C", "X", False, T0 + dt.timedelta(hours=hours))


# Made-up deliveries for the test: a fixture later given a result, a correction,
# an exact re-delivery, a late row, a negative score and a same-team row.
WAVE_1 = [
    _row(1, 1, "A", "B", None, None, 1),
    _row(2, 2, "B", " C", 1, 1, 2),
    _row(3, 3, "A", "C", 2, 0, 3),
    _row(3, 3, "A", "C", 2, 0, 3),
]
WAVE_2 = [
    _row(1, 1, "A", "B", 3, 1, 10),
    _row(3, 3, "A", "C", 2, 2, 11),
    _row(4, 4, "C", "A", -1, 0, 12),
    _row(5, 5, "A", "A ", 1, 0, 13),
    _row(2, 2, "B", "C", 0, 1, 1),
]


def _write(spark, rows, path):
    _results(spark, rows).write.mode("overwrite").parquet(path)


def test_results_upsert_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="pitchline-stream-")
    landing = os.path.join(root, "landing")
    _write(spark, WAVE_1, os.path.join(landing, "d1"))
    jobs.upsert_results(spark, os.path.join(landing, "*"), os.path.join(root, "state"))
    _write(spark, WAVE_2, os.path.join(landing, "d2"))
    got = jobs.upsert_results(spark, os.path.join(landing, "*"), os.path.join(root, "state"))
    # A third run with nothing new changes nothing.
    again = jobs.upsert_results(spark, os.path.join(landing, "*"), os.path.join(root, "state"))
    valid, _ = split_results(_results(spark, WAVE_1 + WAVE_2))
    expected = latest_per_key(valid, ["match_id"], ["loaded_at"])
    assert rows_of_spark(got) == rows_of_spark(expected)
    assert rows_of_spark(again) == rows_of_spark(expected)
    scores = {r.match_id: (r.home_score, r.away_score) for r in got.collect()}
    assert scores == {1: (3, 1), 2: (1, 1), 3: (2, 2)}
    quarantined = spark.read.parquet(os.path.join(root, "state", "rows")).where("reason IS NOT NULL")
    assert {(r.match_id, r.reason) for r in quarantined.collect()} == {(4, "negative score"), (5, "same team on both sides")}


def test_team_form_counts_late_and_corrected_rows(spark):
    root = tempfile.mkdtemp(prefix="pitchline-stream-")
    landing = os.path.join(root, "landing")
    _write(spark, WAVE_1, os.path.join(landing, "d1"))
    jobs.team_form(spark, os.path.join(landing, "*"), os.path.join(root, "state"))
    _write(spark, WAVE_2, os.path.join(landing, "d2"))
    got = {r.team: r for r in jobs.team_form(spark, os.path.join(landing, "*"), os.path.join(root, "state")).collect()}
    # Current rows: 1 A-B 3:1, 2 B-C 1:1, 3 A-C 2:2, 4 has a negative score, 5 is A v A 1:0,
    # which gives A two appearances; its last three are match 5 away, match 5 home, match 3.
    assert got["A"].matches == 3
    assert got["A"].avg_goals_for == (0 + 1 + 2) / 3
    assert got["B"].matches == 2 and got["B"].avg_points == (0 + 1) / 2
    assert got["C"].avg_goals_against == (1 + 2) / 2


def test_latest_elo_skips_unparseable_dates(spark):
    root = tempfile.mkdtemp(prefix="pitchline-stream-")
    landing = os.path.join(root, "landing")
    # Made-up rating rows, including text that names no day.
    first = [("2001-01-05", "A ", 1500.0, 3.0, None), ("1/6/2001", "A", 1490.0, -10.0, None),
             ("unknown", "A", 1700.0, 1.0, None), ("2001-01-01", "B", None, None, None)]
    second = [("2/30/2001", "A", 1800.0, 0.0, None), ("2001-01-06", "A", 1495.0, None, None),
              ("2001-01-03", "B", 1400.0, 2.0, None)]
    spark.createDataFrame(first, ELO_HISTORY).write.parquet(os.path.join(landing, "d1"))
    jobs.latest_elo(spark, os.path.join(landing, "*"), os.path.join(root, "state"))
    spark.createDataFrame(second, ELO_HISTORY).write.parquet(os.path.join(landing, "d2"))
    got = {r.team: r for r in jobs.latest_elo(spark, os.path.join(landing, "*"), os.path.join(root, "state")).collect()}
    assert got["A"].rating_date == dt.date(2001, 1, 6) and got["A"].rating == 1495.0 and got["A"].ratings == 3
    assert got["B"].rating == 1400.0 and got["B"].ratings == 1
    assert spark.read.parquet(os.path.join(root, "state", "rows")).filter("team = 'A' AND reason = 'unparseable date'").count() == 2


def test_no_deliveries_give_an_empty_table(spark):
    root = tempfile.mkdtemp(prefix="pitchline-stream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    for name, job in (("a", jobs.upsert_results), ("b", jobs.team_form), ("c", jobs.latest_elo)):
        assert job(spark, landing, os.path.join(root, name)).count() == 0


def test_every_split_into_batches_gives_the_same_table(spark):
    root = tempfile.mkdtemp(prefix="pitchline-stream-")
    rows = WAVE_1 + WAVE_2
    for at, row in enumerate(reversed(rows)):
        _write(spark, [row], os.path.join(root, "landing", f"d{at}"))
    got = jobs.upsert_results(spark, os.path.join(root, "landing", "*"), os.path.join(root, "state"), max_files=2)
    valid, _ = split_results(_results(spark, rows))
    assert rows_of_spark(got) == rows_of_spark(latest_per_key(valid, ["match_id"], ["loaded_at"]))
