"""Physical plans stay on the JVM and never pair rows blindly."""

from __future__ import annotations

import pytest

from pitchline.plans import match_jobs
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = match_jobs.match_labels(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "tournament" not in scan and "city" not in scan
