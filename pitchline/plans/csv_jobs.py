"""The feature job from CSV files to a CSV file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitchline.plans import features as fe
from pitchline.sources.schemas import ELO_HISTORY, MATCH_RESULTS, RANKING_HISTORY
from pitchline.sources.tables import read_csv_typed, read_many, write_csv


def build_feature_csv(
    spark: SparkSession, results: str, rankings: Sequence[str], ratings: str, aliases: DataFrame, out: str
) -> DataFrame:
    """Build the feature table from CSV files, write it as CSV by date and match, and read it back.

    Later ranking files win where several have the same team and day. A rerun
    replaces the feature CSV.
    """
    without_file = StructType([field for field in RANKING_HISTORY.fields if field.name != "file_seq"])
    features = fe.build_feature_table(
        read_csv_typed(spark, results, MATCH_RESULTS),
        read_many(spark, rankings, without_file),
        read_csv_typed(spark, ratings, ELO_HISTORY),
        aliases,
    )
    form = [f"diff_{column}" for column in fe.FORM_COLUMNS]
    others = [column for column in features.columns if column not in form]
    at = others.index("fifa_points_local")
    ordered = features.select(*others[:at], *form, *others[at:])
    write_csv(ordered.orderBy("date", "match_id"), out)
    return read_csv_typed(spark, out, ordered.schema).orderBy("date", "match_id")
