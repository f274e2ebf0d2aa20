"""What staged and exported tables leave on disk."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from pitchline.llm.storage import saved
from pitchline.session import SHUFFLE_CLEANUP_CONF
from pitchline.sources.tables import stage_table, write_csv


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(at).getName() for at in range(files.length()))
    return {name for name in names if name.startswith("shuffle_")}


def test_kept_tables_leave_no_shuffle_files(spark):
    setting = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("part")).count()
    for keep in (lambda df: stage_table(df, "counts"), saved):
        before = shuffle_files(spark)
        kept = keep(counts)
        until = time.monotonic() + 10
        while shuffle_files(spark) - before and time.monotonic() < until:
            time.sleep(0.1)
        assert not shuffle_files(spark) - before
        assert kept.agg(F.count("*"), F.sum("count")).first() == (100, 10_000)
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF, None) == setting


def test_csv_exports_are_compressed(spark, tmp_path):
    rows = spark.range(20_000).select("id", F.lit("the same text in every row").alias("text"))
    write_csv(rows, str(tmp_path / "out.csv"))
    size = sum(part.stat().st_size for part in (tmp_path / "out.csv").glob("part-*"))
    assert 0 < size < 20_000 * len("the same text in every row") / 3
