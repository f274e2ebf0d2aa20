"""The whole feature table against its parts stated in SQL, from Parquet and through CSV files."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import assert_same, duck
from pitchline.plans import csv_jobs, match_jobs, rating_jobs
from pitchline.plans import features as fe
from pitchline.sources import Tables
from pitchline.sources.tables import read_csv_typed, write_csv

MATCH = "match_id date home_score away_score tournament city country neutral result tournament_weight".split()


def feature_sql(columns: list[str]) -> str:
    source = lambda name: "b" if name in MATCH else "r" if "fifa" in name or "ranking" in name else "f" if "avg" in name else "e"
    return f"""
    SELECT {', '.join(f'{source(name)}.{name}' for name in columns)}
    FROM ({match_jobs.BASE_MATCH_RESULTS_SQL}) b JOIN ({match_jobs.TEAM_FORM_FEATURES_SQL}) f USING (match_id)
    JOIN ({rating_jobs.RANKING_FEATURES_SQL}) r USING (match_id) JOIN ({rating_jobs.ELO_FEATURES_SQL}) e USING (match_id)
    """


def test_feature_table_holds_every_part(spark, sf_dir):
    t = Tables(spark, sf_dir)
    table = fe.build_feature_table(t.match_results, t.ranking_history, t.elo_history, t.team_aliases)
    assert_same(table, duck(sf_dir), feature_sql(table.columns))


def test_features_through_csv_files(spark, small_dir, tmp_path):
    """The ranking history comes in five files, with stray spaces in their headers."""
    t = Tables(spark, small_dir)
    write_csv(t.match_results, f"{tmp_path}/results.csv")
    write_csv(t.elo_history, f"{tmp_path}/ratings.csv")
    part = F.least(F.col("file_seq"), F.lit(2)) + F.when(F.col("file_seq") < 2, 0).otherwise(F.pmod(F.hash("country_full", "rank_date"), F.lit(3)))
    history = t.ranking_history.withColumn("file_seq", part.cast("int"))
    files = [f"{tmp_path}/ranking-{number}.csv" for number in range(5)]
    for number, path in enumerate(files):
        own = history.where(F.col("file_seq") == number).drop("file_seq")
        write_csv(own.toDF(*(f" {name} " for name in own.columns)), path)
    got = csv_jobs.build_feature_csv(spark, f"{tmp_path}/results.csv", files, f"{tmp_path}/ratings.csv", t.team_aliases, f"{tmp_path}/out.csv")
    order = [(row.date, row.match_id) for row in got.collect()]
    assert order and order == sorted(order)
    assert_same(got, duck(small_dir), feature_sql(got.columns))


def test_text_that_does_not_fit_its_type_is_reported(spark, tmp_path):
    path = tmp_path / "made_up.csv"
    path.write_text("n,day\n1,2020-01-02\nseven,2020-01-03\n2.0,\n")
    schema = spark.createDataFrame([], "n int, day date").schema
    with pytest.raises(PySparkException, match="n is no int: seven"):
        read_csv_typed(spark, str(path), schema).collect()
    assert [row.n for row in read_csv_typed(spark, str(path), schema, strict=False).collect()] == [1, None, 2]
