"""Attack and defence of every team, allowing for the opponents it met.

A team's attack times an opponent's defence is the number of goals it should
score against it. Both are solved for all teams at once:

    attack  = (goals scored + 1)   / (1 + sum of the opponents' defence)
    defence = (goals conceded + 1) / (1 + sum of the opponents' attack)

Putting one into the other again and again leads to the solution, but slowly
where groups of teams rarely meet. Each step therefore starts from the best
mixture of the last few (Anderson acceleration), and the totals of attack and
defence, equal in the solution, are kept equal. Work per step is two joins
over one row per pair of teams; only sums reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.sources.tables import stage_table

#: Steps whose results are mixed.
REMEMBERED = 6


def team_pairs(timeline: DataFrame) -> DataFrame:
    """``(team, opponent, matches, scored, conceded)`` from one row per match and side."""
    return timeline.groupBy("team", "opponent").agg(
        F.count("*").alias("matches"), F.sum("scored").alias("scored"), F.sum("conceded").alias("conceded")
    )


def _faced(pairs: DataFrame, values: DataFrame, value: Column) -> DataFrame:
    """One plus the sum of the opponents' ``value``, once per match played, for each team."""
    opponents = values.select(F.col("team").alias("opponent"), value.alias("value"))
    # Sent to all executors through the driver otherwise, in every step anew.
    return pairs.join(opponents.hint("merge"), "opponent").groupBy("team").agg((1 + F.sum(F.col("matches") * F.col("value"))).alias("faced"))


def _best_mixture(products: np.ndarray) -> np.ndarray:
    """Weights with sum 1 that make the mixture of the last steps' errors smallest, from the errors' inner products."""
    apart = products[-1, -1] - products[-1, :-1] - products[:-1, -1:] + products[:-1, :-1]
    shares = np.linalg.lstsq(apart, products[-1, -1] - products[:-1, -1], rcond=1e-13)[0]
    return np.append(shares, 1 - shares.sum())


def opponent_adjusted(pairs: DataFrame, tolerance: float = 5e-5, most_steps: int = 200) -> DataFrame:
    """``(team, matches, attack, defence)``, each value within ``tolerance`` (relative) of the exact solution.

    ``pairs`` is as from ``team_pairs``, with both teams of every match. An empty
    table gives an empty result. Raises ``ArithmeticError`` if ``most_steps``
    steps don't reach the tolerance.
    """
    pairs = stage_table(pairs, "team_pairs")
    level = F.log(F.col("conceded") / (1 + F.col("matches"))).alias("level")
    state = pairs.groupBy("team").agg(
        F.sum("matches").alias("matches"), (1.0 + F.sum("scored")).alias("scored"), (1.0 + F.sum("conceded")).alias("conceded")
    ).select("*", level, F.array().cast("array<double>").alias("steps"), F.array().cast("array<double>").alias("errors"))
    products, sums = np.empty((0, 0)), np.empty(0)
    for _ in range(most_steps):
        attacks = state.join(_faced(pairs, state, F.exp("level")).hint("merge"), "team").withColumn("attack", F.col("scored") / F.col("faced")).drop("faced")
        attacks = stage_table(attacks, "attack")
        solved = attacks.join(_faced(pairs, attacks, F.col("attack")).hint("merge"), "team").withColumn("defence", F.col("conceded") / F.col("faced"))
        solved = stage_table(solved.withColumn("error", F.log("defence") - F.col("level")), "defence")
        # How far the solution can be: each team's own equation outweighs its opponents' by one part in ``faced``.
        distance = F.max(F.col("faced") * F.abs(F.expm1("error")))
        earlier = [F.sum(F.col("error") * F.col("errors")[at]) for at in range(len(sums))]
        teams, far, attack, defence, total, square, *shared = solved.agg(
            F.count("*"), distance, F.sum("attack"), F.sum("defence"), F.sum("error"), F.sum(F.col("error") ** 2), *earlier
        ).first()
        if not teams or far <= tolerance:
            return solved.select("team", "matches", "attack", "defence")
        # The same factor for all teams makes the totals of attack and defence equal.
        shift = math.log(attack / defence) / 2
        column = np.array(shared, float) + shift * sums
        own = square + 2 * shift * total + teams * shift**2
        products = np.block([[products, column[:, None]], [column[None, :], np.array([[own]])]])[-REMEMBERED:, -REMEMBERED:]
        sums = np.append(sums, total + teams * shift)[-REMEMBERED:]
        kept = lambda values, new: F.slice(F.concat(values, F.array(new)), -len(sums), len(sums))
        state = solved.select(
            "team", "matches", "scored", "conceded",
            kept("steps", F.log("defence") + shift).alias("steps"), kept("errors", F.col("error") + shift).alias("errors"),
        )
        mixture = _best_mixture(products) if len(sums) > 1 else np.ones(1)
        state = state.withColumn("level", sum((F.lit(float(share)) * F.col("steps")[at] for at, share in enumerate(mixture)), F.lit(0.0)))
    raise ArithmeticError(f"team strengths still move after {most_steps} steps")
