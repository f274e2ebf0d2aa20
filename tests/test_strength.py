"""Opponent-adjusted attack and defence against the exact solution, on schedules made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchline.operators.strength import _faced, opponent_adjusted, team_pairs
from pitchline.plans.summary_jobs import opponent_adjusted_ratings


def exact(teams, played):
    """Newton's method on all equations at once; ``played`` holds (team, opponent, scored, conceded) for both sides."""
    at = {team: n for n, team in enumerate(teams)}
    size = len(teams)
    met, scored, conceded = np.zeros((size, size)), np.ones(size), np.ones(size)
    for team, other, goals, against in played:
        met[at[team], at[other]] += 1
        scored[at[team]] += goals
        conceded[at[team]] += against
    attack = defence = np.ones(size)
    for _ in range(5):
        attack = scored / (1 + met @ defence)
        defence = conceded / (1 + met @ attack)
    logs = np.log(np.concatenate((attack, defence)))
    for _ in range(60):
        attack, defence = np.split(np.exp(logs), 2)
        both = met * np.outer(attack, defence)
        own = np.concatenate((both.sum(1) + attack, both.sum(0) + defence))
        logs -= np.linalg.solve(np.diag(own) + np.block([[np.zeros_like(both), both], [both.T, np.zeros_like(both)]]),
                                own - np.concatenate((scored, conceded)))
    return {team: (a, d) for team, a, d in zip(teams, *np.split(np.exp(logs), 2))}


def check(rows, played):
    solution = exact(sorted({p[0] for p in played}), played)
    assert {r.team for r in rows} == set(solution)
    for r in rows:
        assert r.matches == sum(p[0] == r.team for p in played)
        assert math.isclose(r.attack, solution[r.team][0], rel_tol=1e-4) and math.isclose(r.defence, solution[r.team][1], rel_tol=1e-4)
    assert math.isclose(sum(r.attack for r in rows), sum(r.defence for r in rows), rel_tol=1e-4)


@pytest.mark.parametrize("groups, links", [([12], 0), ([10, 8], 1), ([10, 6, 2], 0)])
def test_strengths_where_groups_rarely_meet(spark, groups, links):
    rng, played, first = np.random.default_rng(len(groups)), [], 0
    for size in groups:
        for _ in range(400):
            a, b = rng.choice(size, 2, replace=False) + first
            played.append((int(a), int(b), int(rng.poisson(1.0 + a % 3)), int(rng.poisson(1.0 + b % 3))))
        first += size
    played += [(0, groups[0], 2, 1)] * links
    played += [(b, a, against, goals) for a, b, goals, against in played]
    timeline = spark.createDataFrame(played, "team long, opponent long, scored int, conceded int")
    check(opponent_adjusted(team_pairs(timeline)).collect(), played)


def test_strengths_without_matches(spark):
    assert opponent_adjusted(team_pairs(spark.createDataFrame([], "team long, opponent long, scored int, conceded int"))).collect() == []


def test_ratings_of_the_results_feed(spark, sf_dir):
    feed = spark.read.parquet(f"{sf_dir}/match_results.parquet")
    current = {}
    for r in feed.select("match_id", "loaded_at", "date", "home_team", "away_team", "home_score", "away_score").collect():
        current[r.match_id] = max(current.get(r.match_id, r), r, key=lambda row: row.loaded_at)
    name = lambda text: "".join(text.split())
    played = [
        (name(r.home_team), name(r.away_team), r.home_score, r.away_score) for r in current.values()
        if r.date.year >= 1993 and r.home_score is not None and r.away_score is not None
        and r.home_score >= 0 and r.away_score >= 0 and name(r.home_team) != name(r.away_team)]
    played += [(b, a, against, goals) for a, b, goals, against in played]
    check(opponent_adjusted_ratings(spark, sf_dir).collect(), played)


def test_steps_send_no_table_through_the_driver(spark):
    pairs = spark.createDataFrame([("a", "b", 1), ("b", "a", 1)], "team string, opponent string, matches long")
    values = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "team string, value double")
    faced = _faced(pairs, values, F.col("value"))
    assert "Broadcast" not in faced._jdf.queryExecution().executedPlan().toString()
    assert {r.team: r.faced for r in faced.collect()} == {"a": 3.0, "b": 2.0}
