"""Column expressions built from Spark's own functions (no Python UDFs)."""

from pitchline.functions.dates import RATING_DATE_FORMATS, parse_mixed_date
from pitchline.functions.outcomes import (
    AWAY_WIN,
    CLASSES,
    DEFAULT_TOURNAMENT_WEIGHT,
    DRAW,
    HOME_WIN,
    TOURNAMENT_WEIGHT_RULES,
    draw_threshold_pick,
    likeliest_class,
    match_result,
    result_points,
    rounded_goals,
    tournament_weight,
)
from pitchline.functions.text import WHITESPACE_CLASS, clean_string_columns, strip_whitespace, trim_whitespace

__all__ = [
    "AWAY_WIN",
    "CLASSES",
    "DEFAULT_TOURNAMENT_WEIGHT",
    "DRAW",
    "HOME_WIN",
    "RATING_DATE_FORMATS",
    "TOURNAMENT_WEIGHT_RULES",
    "WHITESPACE_CLASS",
    "clean_string_columns",
    "draw_threshold_pick",
    "likeliest_class",
    "match_result",
    "parse_mixed_date",
    "result_points",
    "rounded_goals",
    "strip_whitespace",
    "tournament_weight",
    "trim_whitespace",
]
