"""The saved form table after late results against one saved anew, on deliveries made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pitchline.plans import late_results as late

FEED = "match_id long, date date, home_team string, away_team string, home_score int, away_score int, loaded_at timestamp"
TEAMS = ["Ash ford", "Brook", "Cliff", "Dale", "Edge"]


def delivery(rng: random.Random, match_id: int, hour: int) -> tuple:
    day = dt.date(rng.choice([1990, 1992, 1993, 1994, 2001]), rng.randint(1, 12), rng.randint(1, 28))
    home, away = rng.sample(TEAMS, 2) if rng.random() < 0.95 else ["Brook"] * 2
    score = lambda: rng.choice([None, 0, 1, 2, 3])
    return match_id, day, home, away, score(), score(), dt.datetime(2026, 1, 1) + dt.timedelta(hours=hour)


@pytest.mark.parametrize("seed", range(3))
def test_updates_equal_a_table_saved_anew(spark, tmp_path, seed):
    rng = random.Random(seed)
    first = [delivery(rng, match_id, match_id) for match_id in range(150)]
    # The only match of its year, which moves to another one later.
    first.append((900, dt.date(1950, 5, 5), "Brook", "Dale", 1, 0, dt.datetime(2026, 1, 2)))
    corrections = [delivery(rng, rng.randint(0, 170), 500 + hour) for hour in range(12)]
    corrections.append((900, dt.date(1993, 5, 5), "Brook", "Dale", 1, 0, dt.datetime(2026, 2, 2)))
    feed = lambda rows: spark.createDataFrame(rows, FEED)
    path, anew = str(tmp_path / "updated"), str(tmp_path / "anew")
    rows = lambda at: {r.match_id: r.asDict() for r in late.form_table(spark, at).drop("loaded_at").collect()}

    late.save_form_table(feed(first), path)
    before = rows(path)
    changes = {r.match_id: r for r in late.update_form_table(feed(first + corrections + first), path).collect()}
    late.save_form_table(feed(first + corrections), anew)
    after = rows(path)
    assert after == rows(anew)
    shown = lambda row: row and {c: row[c] for c in ["date", *late.SIDE_FORM]}
    differing = {i for i in before.keys() | after.keys() if shown(before.get(i)) != shown(after.get(i))}
    assert set(changes) == differing and len(differing) < len(after)
    for match_id, change in changes.items():
        assert (change.old and change.old.asDict()) == shown(before.get(match_id))
        assert (change.new and change.new.asDict()) == shown(after.get(match_id))
    assert late.update_form_table(feed(first + corrections), path).count() == 0 and rows(path) == after


def test_a_missing_table_is_reported(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="save one first"):
        late.form_table(spark, str(tmp_path / "none"))


def test_entered_days_read_the_timeline_once(spark, tmp_path):
    """Team A plays every day; a change on its third day enters the form of that day and the next three."""
    days = spark.range(10).selectExpr("'A' team", "date_add(date'2020-01-01', int(id)) date")
    days.write.parquet(str(tmp_path / "timeline"))
    entered = late._entered_days(spark.read.parquet(str(tmp_path / "timeline")), days.where("date = '2020-01-03'"), 3)
    assert str(tmp_path / "timeline") not in "".join(entered.inputFiles())
    assert sorted(row.date.day for row in entered.collect()) == [3, 4, 5, 6]
