"""Fill errors, the medal table to 2021 and medal forecasts, against results worked out by hand or by brute force."""

from __future__ import annotations

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from podium import schemas
from podium.operators import impute, profile
from podium.plans import forecast, medals

from conftest import data_dir


def test_fill_errors_equal_leaving_out_each_value(spark):
    draw = random.Random(2)
    rows = [(draw.choice("ab"), draw.choice("xyz"), draw.choice([None, 1.0, 2.0, 5.5, float(draw.randint(0, 20))]), float(draw.randint(0, 3))) for _ in range(150)] + [("c", "x", 9.0, None)]
    levels = {"both": ["k", "l"], "one": ["k"], "all": []}
    got = {(r["column_name"], r["level"]): r for r in impute.fill_errors(spark.createDataFrame(rows, "k string, l string, v double, u double"), {"v": "median", "u": "mean"}, levels).collect()}
    assert len(got) == 6
    for column, at, stat in (("v", 2, statistics.median), ("u", 3, statistics.mean)):
        for level, keys in levels.items():
            misses = []
            for i, row in enumerate(rows):
                others = [o[at] for j, o in enumerate(rows) if j != i and o[: len(keys)] == row[: len(keys)] and o[at] is not None]
                if row[at] is not None and others:
                    misses.append(row[at] - stat(others))
            found = got[column, level]
            assert found["checked"] == len(misses)
            assert found["mean_abs_error"] == pytest.approx(statistics.mean(map(abs, misses)))
            assert found["rmse"] == pytest.approx(math.sqrt(statistics.mean(m * m for m in misses)))


def test_fill_errors_without_values(spark):
    empty = spark.createDataFrame([("a", None), ("b", 1.0)], "k string, v double")
    assert [tuple(r) for r in impute.fill_errors(empty, {"v": "median"}, {"k": ["k"]}).collect()] == [("v", "k", 0, None, None)]


def test_names_inside_longer_names(spark):
    names = spark.createDataFrame([("Guinea",), ("Equatorial Guinea",), ("Isle-Nord",), ("isle nord",), (None,), ("!",)], "name string")
    texts = ["Republic of Equatorial guinea", "GUINEA", "Guinean Union", "The Isle (Nord) Team", "Nord Isle", "", "Guinea Isle Nord"]
    got = {r["text"]: r["name"] for r in medals.find_names(spark.createDataFrame([(t,) for t in texts], "text string"), names).collect()}
    assert got == {texts[0]: "Equatorial Guinea", "GUINEA": "Guinea", texts[3]: "Isle-Nord", texts[6]: "Isle-Nord"}


def test_medal_table_to_2021(spark):
    # made-up results: a team medal of two members, a code without a region, an unknown code and shared places
    entry = lambda team, noc, medal, event: (1, "N", "F", None, None, None, team, noc, "2000 Summer", 2000, "Summer", "C", "S", event, medal)
    entries = spark.createDataFrame([entry("A", "AAA", "Gold", "x"), entry("A", "AAA", "Gold", "x"), entry("A-1", "AAA", "Gold", "x"), entry("B", "BBB", "Silver", "x"), entry("Z", "ZZZ", "Gold", "y")], schemas.ATHLETE_EVENTS)
    regions = spark.createDataFrame([("AAA", "Alpha", None), ("BBB", None, None), ("CCC", "Gamma", None)], schemas.NOC_REGIONS)
    standings = spark.createDataFrame([(1, "Republic of Gamma", 2, 0, 0, 2, 1), (2, "Delta", 0, 1, 0, 1, 2), (3, "Nil", 0, 0, 0, 0, 3)], schemas.MEDAL_STANDINGS)
    got = medals.medal_table_to_2021(entries, regions, standings).collect()
    assert sorted(map(tuple, got)) == [("Alpha", 2, 0, 0, 2, 0, 1), ("BBB", 0, 1, 0, 1, 0, 3), ("Delta", 0, 1, 0, 1, 1, 3), ("Gamma", 2, 0, 0, 2, 2, 1)]


def test_forecasts_only_know_earlier_medals(spark):
    entries = spark.read.schema(schemas.ATHLETE_EVENTS).parquet(f"{data_dir('sf0.001')}/athlete_events.parquet")
    rows = forecast.forecast_medals(entries).collect()
    assert len(rows) == entries.where("year >= 2000").select("athlete_id", "games", "event").distinct().count()
    assert all(0 <= r["probability"] <= 1 for r in rows)
    won = [r["probability"] for r in rows if r["won"]]
    lost = [r["probability"] for r in rows if not r["won"]]
    assert sum((w > l) + (w == l) / 2 for w in won for l in lost) >= 0.55 * len(won) * len(lost)
    assert abs(statistics.mean(r["probability"] for r in rows) - len(won) / len(rows)) < 0.1
    changed = entries.withColumn("medal", F.when(F.col("year") == 2008, F.lit("Gold")).otherwise(F.col("medal")))
    before = {(r["athlete_id"], r["games"], r["event"]): r["probability"] for r in rows}
    after = {(r["athlete_id"], r["games"], r["event"]): r["probability"] for r in forecast.forecast_medals(changed).collect()}
    assert all(after[k] == pytest.approx(p, abs=1e-12) for k, p in before.items() if int(k[1][:4]) <= 2008)
    assert any(abs(after[k] - p) > 1e-6 for k, p in before.items() if int(k[1][:4]) > 2008)


def test_forecasts_without_a_past(spark):
    row = (1, "N", "F", None, None, None, "T", "AAA", "2004 Summer", 2004, "Summer", "C", "S", "E", "Gold")
    got = forecast.forecast_medals(spark.createDataFrame([row, row], schemas.ATHLETE_EVENTS)).collect()
    assert [tuple(r) for r in got] == [(1, "2004 Summer", "E", True, forecast.PRIOR_SHARE)]


def test_histogram_has_at_most_fifty_bins(spark):
    # half of the values are equal, so the quartiles are too
    values = spark.createDataFrame([(float(i if i > 7500 else 0),) for i in range(10_000)], "height double")
    assert profile.histogram(values, ["height"]).count() == 50
