"""Declared schemas of the input tables.

Reading with a declared schema means a drifting file fails loudly instead of
silently changing a column's type, and lets Spark skip schema inference.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MATCH_RESULTS = _schema(
    ("match_id", LongType()),
    ("date", DateType()),
    ("home_team", StringType()),
    ("away_team", StringType()),
    ("home_score", IntegerType()),
    ("away_score", IntegerType()),
    ("tournament", StringType()),
    ("city", StringType()),
    ("country", StringType()),
    ("neutral", BooleanType()),
    ("loaded_at", TimestampType()),
)

RANKING_HISTORY = _schema(
    ("rank_date", DateType()),
    ("country_full", StringType()),
    ("country_abrv", StringType()),
    ("rank", IntegerType()),
    ("total_points", DoubleType()),
    ("previous_points", DoubleType()),
    ("rank_change", IntegerType()),
    ("confederation", StringType()),
    ("file_seq", IntegerType()),
)

ELO_HISTORY = _schema(
    ("date", StringType()),
    ("team", StringType()),
    ("rating", DoubleType()),
    ("change", DoubleType()),
    ("rank", IntegerType()),
)

MATCH_FORECASTS = _schema(
    ("forecast_id", LongType()),
    ("match_id", LongType()),
    ("provider", StringType()),
    ("issued_at", TimestampType()),
    ("p_draw", DoubleType()),
    ("p_home", DoubleType()),
    ("p_away", DoubleType()),
    ("exp_home_goals", DoubleType()),
    ("exp_away_goals", DoubleType()),
)

TEAM_ALIASES = _schema(
    ("source", StringType()),
    ("alias", StringType()),
    ("name", StringType()),
)

GROUP_SLOTS = _schema(
    ("group_name", StringType()),
    ("team", StringType()),
    ("pot", IntegerType()),
    ("tournament", StringType()),
)

PAIR_REQUESTS = _schema(
    ("request_id", LongType()),
    ("requested_at", TimestampType()),
    ("team_a", StringType()),
    ("team_b", StringType()),
    ("n_draws", IntegerType()),
)

SCHEMAS: dict[str, StructType] = {
    "match_results": MATCH_RESULTS,
    "ranking_history": RANKING_HISTORY,
    "elo_history": ELO_HISTORY,
    "match_forecasts": MATCH_FORECASTS,
    "team_aliases": TEAM_ALIASES,
    "group_slots": GROUP_SLOTS,
    "pair_requests": PAIR_REQUESTS,
}
