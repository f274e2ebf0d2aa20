"""What each model must achieve, on rows whose outcome is known to follow some features."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from pitchline.plans import model_jobs as mj
from pitchline.plans.features import FEATURES


@pytest.fixture
def made_up(spark, monkeypatch):
    """Made-up matches: the ranking difference decides most of them, the other features decide none."""
    draw = random.Random(7)
    rows = []
    for number in range(1500):
        values = [draw.gauss(0, 1) for _ in FEATURES]
        strength = values[FEATURES.index("diff_ranking")] + draw.gauss(0, 0.2)
        result = 0 if abs(strength) < 0.4 else 1 if strength > 0 else 2
        day = dt.date(2021, 1, 1) + dt.timedelta(days=number)
        rows.append((number, day, result, *values))
    schema = "match_id long, date date, result int, " + ", ".join(f"{name} double" for name in FEATURES)
    table = spark.createDataFrame(rows, schema).withColumns({"home_score": F.lit(1), "away_score": F.lit(1)})
    monkeypatch.setattr(mj, "_features", lambda *args, **kwargs: table)
    return rows


def test_every_leaderboard_model_beats_guessing(spark, made_up):
    board = mj.model_leaderboard(spark, "").collect()
    assert {row.model for row in board} == {"boosted_a", "boosted_b", "boosted_c", "random_forest", "logistic"}
    test = [row[2] for row in made_up if mj.LEADERBOARD_CUT <= row[1] < mj.LEADERBOARD_END]
    train = [row[2] for row in made_up if row[1] < mj.LEADERBOARD_CUT]
    constant = -sum(math.log(train.count(result) / len(train)) for result in test) / len(test)
    for row in board:
        assert row.accuracy > max(map(test.count, range(3))) / len(test) + 0.1 and 0 < row.log_loss < constant, row
    assert [row.model for row in sorted(board, key=lambda r: r["rank"])] == [row.model for row in sorted(board, key=lambda r: (-r.accuracy, r.model))]
    assert sorted(row["rank"] for row in board) == [1, 2, 3, 4, 5]


def test_the_deciding_feature_ranks_first(spark, made_up):
    ranking = sorted(mj.feature_importance(spark, "").collect(), key=lambda row: row["rank"])
    assert ranking[0].feature == "diff_ranking" and ranking[0].importance > 0.5
    assert sorted(row.feature for row in ranking) == sorted(FEATURES)
    assert sum(row.importance for row in ranking) == pytest.approx(1, abs=1e-9) and ranking[-1].importance >= 0
    assert ranking == sorted(ranking, key=lambda row: (-row.importance, row.feature))
