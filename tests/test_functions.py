"""Column expressions and operators on small hand-built rows, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchline.functions import (
    match_result,
    parse_mixed_date,
    result_points,
    rounded_goals,
    strip_whitespace,
    tournament_weight,
    trim_whitespace,
)
from pitchline.functions.outcomes import draw_threshold_pick, likeliest_class
from pitchline.operators.asof import asof_join
from pitchline.operators.aggregates import class_weights
from pitchline.operators.evaluation import poisson_deviance, roc_auc


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_strip_whitespace_removes_unicode_spaces(spark):
    rows = [(" South Ko\trea ",), (None,), ("A　B C\u0085",), ("x\n\r\x0b\x0cy",)]
    assert one(spark, strip_whitespace("s"), "s string", rows) == ["SouthKorea", None, "ABC", "xy"]


def test_strip_twice_equals_once(spark):
    rows = [("  a b  ",), (" x ",)]
    once = one(spark, strip_whitespace("s"), "s string", rows)
    twice = one(spark, strip_whitespace(strip_whitespace("s")), "s string", rows)
    assert once == twice


def test_trim_keeps_inner_spaces(spark):
    rows = [("  New  Zealand\t",), ("plain",), (None,)]
    assert one(spark, trim_whitespace("s"), "s string", rows) == ["New  Zealand", "plain", None]


def test_match_result_and_points(spark):
    rows = [(2, 0), (0, 3), (1, 1), (None, 1), (None, None)]
    res = one(spark, match_result("h", "a"), "h int, a int", rows)
    assert res == [1, 2, 0, None, None]
    as_draw = one(spark, match_result("h", "a", missing="draw"), "h int, a int", rows)
    assert as_draw == [1, 2, 0, 0, 0]
    pts = spark.createDataFrame([(r,) for r in res], "r int").select(
        result_points("r", 0), result_points("r", 1)
    ).collect()
    assert [tuple(p) for p in pts] == [(3, 0), (0, 3), (1, 1), (None, None), (None, None)]


@pytest.mark.parametrize(
    "name,weight",
    [
        ("Friendly", 1.0),
        ("FIFAWorldCupqualification", 2.0),
        ("UEFAEuro", 3.0),
        ("UEFANationsLeague", 1.5),
        ("CopaAméricaqualification", 3.0),
        ("UEFAEuroqualification", 1.5),
        ("FIFAWorldCup", 4.0),
        ("CONCACAFnationsleague", 2.0),
        ("FIFAConfederationsCup", 1.5),
        ("FIFAconfederationsCup", 2.0),
        (None, 1.5),
    ],
)
def test_tournament_weight_rules(spark, name, weight):
    assert one(spark, tournament_weight("t"), "t string", [(name,)]) == [weight]


def test_parse_mixed_dates(spark):
    rows = [("1993-01-02",), ("1/2/1993",), ("12/31/2001",), ("2/30/2001",), ("",), ("unknown",), ("25/12/2001",),
            ("2001-2-3",), (None,)]
    got = one(spark, parse_mixed_date("d"), "d string", rows)
    assert got == [dt.date(1993, 1, 2), dt.date(1993, 1, 2), dt.date(2001, 12, 31), None, None, None, None, None, None]


def test_round_half_even(spark):
    rows = [(2.5,), (1.5,), (0.5,), (2.51,), (3.49,)]
    assert one(spark, rounded_goals("x"), "x double", rows) == [2, 2, 0, 3, 3]


def test_likeliest_class_ties_go_low(spark):
    rows = [(0.4, 0.4, 0.2), (0.2, 0.4, 0.4), (0.1, 0.2, 0.7), (1 / 3, 1 / 3, 1 / 3)]
    assert one(spark, likeliest_class("d", "h", "a"), "d double, h double, a double", rows) == [0, 1, 2, 0]


def test_draw_threshold_pick(spark):
    rows = [(0.5, 0.4), (0.3, 0.1), (0.1, 0.5)]
    assert one(spark, draw_threshold_pick("h", "a", 0.15), "h double, a double", rows) == [0, 1, 2]


def test_asof_join_directions(spark):
    left = spark.createDataFrame(
        [("A", dt.date(2000, 1, 1)), ("A", dt.date(2000, 1, 15)), ("A", dt.date(2000, 1, 16)),
         ("A", dt.date(2000, 1, 20)), ("Z", dt.date(2000, 1, 15)), (None, dt.date(2000, 1, 15)),
         ("A", None), ("A", dt.date(2000, 1, 15))],
        "team string, d date",
    ).withColumn("row", F.monotonically_increasing_id())
    right = spark.createDataFrame(
        [("A", dt.date(2000, 1, 10), 100.0), ("A", dt.date(2000, 1, 20), 200.0)], "team string, rd date, v double"
    )

    def run(**kw):
        out = asof_join(left, right, "team", "d", "team", "rd", ["v"], **kw)
        return [r.v for r in out.orderBy("row").collect()]

    assert run() == [100.0, 100.0, 200.0, 200.0, None, None, None, 100.0]
    assert run(direction="backward") == [None, 100.0, 100.0, 200.0, None, None, None, 100.0]
    assert run(direction="backward", allow_exact=False) == [None, 100.0, 100.0, 100.0, None, None, None, 100.0]
    assert run(direction="forward") == [100.0, 200.0, 200.0, 200.0, None, None, None, 200.0]


@pytest.mark.parametrize("direction", ["nearest", "backward", "forward"])
def test_asof_join_of_a_dominant_team_in_short_buckets(spark, direction):
    """Rows of one team over many buckets, some without ratings, against a search of all its ratings."""
    start = dt.date(1990, 1, 1)
    days = [("A", start + dt.timedelta(days=37 * i)) for i in range(200)] + [("B", start), ("C", start)]
    rated = [("A", start + dt.timedelta(days=1000 + i * i)) for i in range(60)] + [("B", start + dt.timedelta(days=9000))]
    right = spark.createDataFrame([(*row, i) for i, row in enumerate(rated)], "team string, rd date, v int")
    left = spark.createDataFrame(days, "team string, d date")

    def best(team, day):
        gaps = [((day - d).days, i) for i, (t, d) in enumerate(rated) if t == team]
        gaps = [(gap, i) for gap, i in gaps if direction == "nearest" or (gap >= 0 if direction == "backward" else gap <= 0)]
        return min(gaps, key=lambda g: (abs(g[0]), -g[0]))[1] if gaps else None

    out = asof_join(left, right, "team", "d", "team", "rd", ["v"], direction, bucket_days=90, busy_rows=100)
    assert {(r.team, r.d): r.v for r in out.collect()} == {row: best(*row) for row in days}


@pytest.mark.parametrize("direction", ["nearest", "backward", "forward"])
@pytest.mark.parametrize("busy_rows", [0, 1000])
def test_asof_join_takes_the_greatest_of_rows_with_equal_times(spark, direction, busy_rows):
    """Left rows are moved once and keep their columns, whether their key is cut into buckets or not."""
    days = [dt.date(1990, 1, 1) + dt.timedelta(days=100 * i) for i in range(40)]
    left = spark.createDataFrame([("A", day, i) for i, day in enumerate(days)] * 2, "team string, d date, i int")
    right = spark.createDataFrame([("A", days[i], rank, 10 * i + rank) for i in (5, 20) for rank in (2, 3, 1)], "team string, rd date, rank int, v int")
    out = asof_join(left, right, "team", "d", "team", "rd", ["v"], direction, bucket_days=365, order=["rank"], busy_rows=busy_rows)
    assert "BroadcastNestedLoopJoin" not in out._jdf.queryExecution().executedPlan().toString()
    first, second = 53, 203
    found = {
        "nearest": lambda i: first if i <= 12 else second,
        "backward": lambda i: None if i < 5 else first if i < 20 else second,
        "forward": lambda i: first if i <= 5 else second if i <= 20 else None,
    }[direction]
    assert sorted((r.i, r.v) for r in out.collect()) == sorted([(i, found(i)) for i in range(40)] * 2, key=lambda row: row[0])


def test_class_weights_example(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (0,), (2,), (2,)], "result int")
    got = {r.result: r.weight for r in class_weights(df).collect()}
    assert got == pytest.approx({0: 2.0, 1: 2 / 3, 2: 1.0})


def test_roc_auc_example(spark):
    rows = spark.createDataFrame(
        [("g", 0, 0.9, 0.1, 0.0), ("g", 0, 0.5, 0.5, 0.0), ("g", 1, 0.5, 0.5, 0.0), ("g", 1, 0.1, 0.9, 0.0)],
        "provider string, label int, p_draw double, p_home double, p_away double",
    )
    got = {r.class_label: r.auc for r in roc_auc(rows, ["provider"]).collect()}
    assert got[1] == pytest.approx(0.875)
    assert got[2] is None


def test_poisson_deviance_example(spark):
    df = spark.createDataFrame([(0.0, 1.0), (2.0, 2.0)], "y double, mu double")
    assert df.select(F.avg(poisson_deviance(F.col("y"), F.col("mu")))).first()[0] == pytest.approx(1.0)


def test_csv_read_stack_and_write(spark, tmp_path):
    from pitchline.sources.schemas import RANKING_HISTORY
    from pitchline.sources.tables import read_csv_typed, read_many, write_csv

    # Made-up ranking files; the second header carries stray spaces and a float-written rank.
    a = tmp_path / "a.csv"
    a.write_text("rank_date,country_full,rank,total_points\n1993-08-08,Aland,1,100.5\n")
    b = tmp_path / "b.csv"
    b.write_text(" rank_date , country_full ,rank,total_points\n1993-08-08,Aland,2.0,110\n1993-09-08,Bros,,\n")
    one = read_csv_typed(spark, str(a), RANKING_HISTORY).first()
    assert one.rank == 1 and one.total_points == 100.5 and one.rank_date == dt.date(1993, 8, 8)
    stacked = read_many(spark, [str(a), str(b)], RANKING_HISTORY)
    got = sorted((r.file_seq, r.country_full, r.rank) for r in stacked.collect())
    assert got == [(0, "Aland", 1), (1, "Aland", 2), (1, "Bros", None)]
    out = tmp_path / "out"
    write_csv(stacked, str(out))
    assert spark.read.option("header", True).csv(str(out)).count() == 3


def test_csv_export_changes_no_value(spark, tmp_path):
    from pitchline.sources.tables import read_csv_typed, write_csv

    # Made-up rows with everything that a careless CSV export loses.
    when = dt.datetime(2026, 3, 1, 12, 30, 15, 123456)
    rows = [
        (2**53 + 1, "", 0.1 + 0.2, when, True), (-(2**63), None, 1e-300, None, None), (3, ' a, "b" \\', None, when, False),
        (4, "line\nbreak\r\nSão", -0.5, when, True), (5, '"', 1.0, when, True), (6, "\\", 1.0, when, True), (7, '\\"', 1.0, when, True),
        (8, " ", 1.0, when, True), (9, "#x", 1.0, when, True), (None, "", None, None, None),
    ]
    df = spark.createDataFrame(rows, "id long, text string, value double, at timestamp, flag boolean").coalesce(1)
    write_csv(df, str(tmp_path / "out.csv"))
    assert set(read_csv_typed(spark, str(tmp_path / "out.csv"), df.schema).collect()) == set(df.collect())


def test_asof_join_reads_the_right_rows_once(spark, tmp_path):
    days = spark.range(40).selectExpr("concat('t', id % 2) team", "date_add(date'2020-01-01', int(id)) d")
    days.selectExpr("team", "d rd", "day(d) v").write.parquet(str(tmp_path / "right"))
    out = asof_join(days, spark.read.parquet(str(tmp_path / "right")), "team", "d", "team", "rd", ["v"], busy_rows=10, bucket_days=7)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "rd#" in line for line in plan.splitlines()) == 1
    assert all(row.d == row.rd for row in out.collect())
