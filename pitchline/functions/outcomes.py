"""Match outcome expressions: labels, points, tournament weights and picks.

Outcome classes are 0 draw, 1 home win, 2 away win throughout the package.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DRAW, HOME_WIN, AWAY_WIN = 0, 1, 2
CLASSES = (DRAW, HOME_WIN, AWAY_WIN)

# Tournament weight rules, tried in order; the first that holds gives the
# weight. Each rule lists alternatives (substring it must contain, substrings
# it must not contain), matched case-sensitively on the whitespace-free name.
TOURNAMENT_WEIGHT_RULES: list[tuple[float, list[tuple[str, tuple[str, ...]]]]] = [
    (4.0, [("FIFAWorldCup", ("FIFAWorldCupqualification",))]),
    (3.0, [("CopaAmérica", ()), ("UEFAEuro", ("qualification",))]),
    (2.0, [("FIFAWorldCupqualification", ()), ("nationsleague", ()), ("confederations", ())]),
    (1.0, [("Friendly", ())]),
]
# Weight of a tournament that no rule matches, a missing name included.
DEFAULT_TOURNAMENT_WEIGHT = 1.5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_result(home_score: Column | str, away_score: Column | str, missing: str = "null") -> Column:
    """1 if home scored more, 2 if fewer, 0 if equal.

    A missing score gives NULL; ``missing='draw'`` labels it a draw instead,
    which is what a naive comparison chain does.
    """
    h, a = _col(home_score), _col(away_score)
    label = (
        F.when(h > a, F.lit(HOME_WIN))
        .when(h < a, F.lit(AWAY_WIN))
        .when(h == a, F.lit(DRAW))
    )
    if missing == "draw":
        label = label.otherwise(F.lit(DRAW))
    elif missing != "null":
        raise ValueError("missing must be 'null' or 'draw'")
    return label.cast("int")


def result_points(result: Column | str, side: Column | str | int) -> Column:
    """League points (3 win, 1 draw, 0 loss) of one side, 0 home or 1 away."""
    r = _col(result)
    s = F.lit(side) if isinstance(side, int) else _col(side)
    won = ((s == 0) & (r == HOME_WIN)) | ((s == 1) & (r == AWAY_WIN))
    return F.when(r.isNull(), F.lit(None)).when(r == DRAW, 1).when(won, 3).otherwise(0).cast("int")


def tournament_weight(
    tournament: Column | str,
    rules: Sequence[tuple[float, Sequence[tuple[str, Sequence[str]]]]] = TOURNAMENT_WEIGHT_RULES,
    default: float = DEFAULT_TOURNAMENT_WEIGHT,
) -> Column:
    """Weight of a tournament name by ordered substring rules."""
    t = _col(tournament)
    expr = None
    for weight, alternatives in rules:
        cond = None
        for must, excludes in alternatives:
            alt = t.contains(must)
            for ex in excludes:
                alt = alt & ~t.contains(ex)
            cond = alt if cond is None else (cond | alt)
        expr = F.when(cond, F.lit(float(weight))) if expr is None else expr.when(cond, F.lit(float(weight)))
    return (expr.otherwise(F.lit(float(default))) if expr is not None else F.lit(float(default))).cast("double")


def likeliest_class(p_draw: Column | str, p_home: Column | str, p_away: Column | str) -> Column:
    """Class with the largest probability; ties go to the lowest class."""
    d, h, a = _col(p_draw), _col(p_home), _col(p_away)
    return (
        F.when((d >= h) & (d >= a), F.lit(DRAW))
        .when(h >= a, F.lit(HOME_WIN))
        .otherwise(F.lit(AWAY_WIN))
        .cast("int")
    )


def draw_threshold_pick(p_home: Column | str, p_away: Column | str, threshold: float) -> Column:
    """Draw when the two win probabilities are closer than ``threshold``, else the likelier side."""
    h, a = _col(p_home), _col(p_away)
    return (
        F.when(F.abs(h - a) < F.lit(threshold), F.lit(DRAW))
        .when(h > a, F.lit(HOME_WIN))
        .otherwise(F.lit(AWAY_WIN))
        .cast("int")
    )


def rounded_goals(rate: Column | str) -> Column:
    """Round a goal rate to the nearest integer, exact halves to the even one."""
    return F.bround(_col(rate), 0).cast("int")
