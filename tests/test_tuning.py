"""Splits read from a saved model against the rows it was grown on, outdated inputs, and drawn counts."""

from __future__ import annotations

import math
import shutil

import pytest
from pyspark.sql import functions as F
from pitchline.operators.numbering import numbered


@pytest.fixture(scope="module")
def tables(spark, small_dir, tmp_path_factory):
    """A copy of the tables that a test may change, also where the tables themselves are read-only."""
    skipped = lambda _, names: [n for n in names if n.startswith("doc")]
    copy = shutil.copytree(small_dir, tmp_path_factory.mktemp("tables") / "copy", ignore=skipped, copy_function=shutil.copyfile)
    copy.chmod(0o755)
    return copy


def test_numbers_follow_the_order(spark):
    rows = [(at % 3 if at % 7 else None, at * 37 % 101, at) for at in range(500)]
    df = spark.createDataFrame(rows, "key int, value int, id int").repartition(5)
    assert [r.id for r in numbered(df, ["value", "id"], "n").orderBy("n").collect()] == [r[2] for r in sorted(rows, key=lambda r: r[1:])]
    got = {(r.key, r.n): r.id for r in numbered(df, [F.desc("value"), "id"], "n", keys=["key"]).collect()}
    for key in (None, 0, 1, 2):
        ids = [r[2] for r in sorted((r for r in rows if r[0] == key), key=lambda r: (-r[1], r[2]))]
        assert [got[key, n] for n in range(1, len(ids) + 1)] == ids
    assert len(got) == 500 and numbered(df.limit(0), ["id"], "n", keys=["key"]).collect() == []
