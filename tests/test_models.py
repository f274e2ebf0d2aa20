"""Model jobs: probability laws, save and reload, missing models, pair symmetry."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pitchline.plans import features as fe
from pitchline.plans import model_jobs as mj
from pitchline.plans.rating_jobs import features_from, saved_features


@pytest.fixture(scope="module")
def trained(spark, small_dir):
    scores = mj.train_outcome_model(spark, small_dir).collect()
    return scores


def test_outcome_scores_are_probabilities(trained):
    assert trained
    for r in trained:
        assert 0.0 <= r.p_draw <= 1.0 and 0.0 <= r.p_local <= 1.0 and 0.0 <= r.p_away <= 1.0
        assert abs(r.p_draw + r.p_local + r.p_away - 1.0) < 1e-9
        best = max((r.p_draw, 0), (r.p_local, 1), (r.p_away, 2), key=lambda x: (x[0], -x[1]))
        assert r.predicted == best[1]


def test_reloaded_model_scores_the_same(spark, small_dir, trained):
    again = mj.score_fixtures(spark, small_dir)
    by_id = {r.match_id: r for r in again.collect()}
    for r in trained:
        assert by_id[r.match_id].p_local == pytest.approx(r.p_local, abs=1e-12)


def test_pair_odds_swap_symmetry(spark, small_dir, trained):
    snapshot = fe.latest_team_snapshot(features_from(spark, small_dir))
    teams = [r.team for r in snapshot.orderBy("team").limit(6).collect()]
    # Made-up requests between known teams, each asked in both orders.
    rows = [(i, teams[i % 6], teams[(i + 1) % 6]) for i in range(6)]
    swapped = [(100 + i, b, a) for i, a, b in rows]
    schema = "request_id long, team_a string, team_b string"
    reqs = spark.createDataFrame(rows + swapped, schema).withColumns({
        "requested_at": F.current_timestamp(), "n_draws": F.lit(1000)})
    model = mj.outcome_model(spark, small_dir)
    odds = {r.request_id: r for r in mj.pair_odds(model, fe.pair_features(reqs, snapshot)).collect()}
    assert len(odds) == 12
    for i in range(6):
        a, b = odds[i], odds[100 + i]
        assert a.p_a == pytest.approx(b.p_b, abs=1e-12)
        assert a.p_draw == pytest.approx(b.p_draw, abs=1e-12)
        assert a.p_draw + a.p_a + a.p_b == pytest.approx(1.0, abs=1e-12)


def test_models_read_one_saved_feature_table(spark, small_dir, trained, monkeypatch):
    def rebuilt(*args, **kwargs):
        raise AssertionError("the feature table was built again")

    monkeypatch.setattr(fe, "build_feature_table", rebuilt)
    assert {r.match_id for r in trained} <= {r.match_id for r in mj.score_fixtures(spark, small_dir).collect()}
    snapshot = fe.latest_team_snapshot(mj.feature_table(spark, small_dir))
    assert snapshot.count() == snapshot.select("team").distinct().count() > 0


def test_missing_feature_table_fails_clearly(spark):
    with pytest.raises(FileNotFoundError, match="build it first"):
        saved_features(spark, "/no/such/tables")


def test_simulated_outcomes_follow_their_odds(spark):
    # Made-up requests; the third asks for nothing, the fourth can only be a draw.
    rows = [(1, "A", "B", 25_001, 0.2, 0.5, 0.3), (2, "C", "D", 1, 0.3, 0.3, 0.4), (3, "E", "F", 0, 0.3, 0.3, 0.4), (4, "G", "H", 7, 1.0, 0.0, 0.0)]
    odds = spark.createDataFrame(rows, "request_id long, team_a string, team_b string, n_draws int, p_draw double, p_a double, p_b double")
    found = mj.simulated_outcomes(odds).collect()
    times = {(r.request_id, r.outcome): r.times for r in found}
    assert sum(n for (request, _), n in times.items() if request == 1) == 25_001
    for outcome, p in (("Draw", 0.2), ("A Wins", 0.5), ("B Wins", 0.3)):
        assert abs(times[1, outcome] - 25_001 * p) <= 5 * (25_001 * p * (1 - p)) ** 0.5 + 1
    assert [r.times for r in found if r.request_id == 2] == [1] and not any(r.request_id == 3 for r in found)
    assert [(r.outcome, r.probability, r.pct, r.report) for r in found if r.request_id == 4] == [("Draw", 1.0, 100.0, "Draw: 100.00% (7 times)")]
    assert set(mj.simulated_outcomes(odds.repartition(5)).collect()) == set(found)


def test_goal_models_give_positive_rates(spark, small_dir):
    rates = mj.expected_goals_models(spark, small_dir)
    assert rates.filter((F.col("lambda_local") <= 0) | (F.col("lambda_away") <= 0)).count() == 0
    assert rates.count() > 0


def test_holdout_evaluation_reports_every_metric(spark, small_dir):
    got = {(r.metric, r.class_label): r.value for r in mj.holdout_evaluation(spark, small_dir).collect()}
    assert {("accuracy", None), ("log_loss", None), ("roc_auc", 0), ("roc_auc", 1), ("roc_auc", 2),
            ("n_train", None), ("n_test", None)} == set(got)
    assert got[("n_train", None)] > 0
