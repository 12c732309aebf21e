"""Properties that must hold for any input (generated rows are made up by hypothesis)."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from podium import schemas
from podium.operators.profile import histogram
from podium.plans import entries as entry_plans
from podium.plans import medals as medal_plans
from podium.plans import questions as q

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

measure = st.one_of(st.none(), st.just(float("nan")), st.integers(30, 220).map(float))
entry = st.tuples(
    st.integers(1, 6),                       # athlete_id
    st.sampled_from(["M", "F"]),
    measure, measure, measure,               # age, height, weight
    st.sampled_from(["T1", "T2", "T3"]),
    st.sampled_from(["Run", "Swim", "Art"]),
    st.sampled_from(["Gold", "Silver", "Bronze", "NA", None]),
    st.sampled_from([1992, 1996]),
)


def to_frame(spark, rows):
    data = [(aid, f"N{aid}", sex, age, h, w, team, team[:3].upper(), f"{year} Summer", year, "Summer", "C", sport,
             f"{sport} e", medal) for aid, sex, age, h, w, team, sport, medal, year in rows]
    return spark.createDataFrame(data, schemas.ATHLETE_EVENTS)


def missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


@SETTINGS
@given(st.lists(entry, min_size=1, max_size=25))
def test_filling_never_changes_a_present_value(spark, rows):
    df = to_frame(spark, rows)
    keyed = spark.createDataFrame(
        [(*r, i) for i, r in enumerate(df.collect())],
        T.StructType(schemas.ATHLETE_EVENTS.fields + [T.StructField("row_id", T.LongType())]))
    raw = {r["row_id"]: r for r in keyed.collect()}
    cleaned = {r["row_id"]: r for r in entry_plans.clean_entries(keyed).filled.collect()}
    assert cleaned.keys() == raw.keys()
    for rid, r in raw.items():
        for c in ("age", "height", "weight"):
            if not missing(r[c]):
                assert cleaned[rid][c] == r[c]


@SETTINGS
@given(st.lists(entry, min_size=1, max_size=25))
def test_medal_kinds_add_up_to_total(spark, rows):
    tally = medal_plans.medal_tally(to_frame(spark, rows)).collect()
    assert all(r["gold"] + r["silver"] + r["bronze"] == r["total"] for r in tally)
    expected = sum(1 for r in rows if r[7] in ("Gold", "Silver", "Bronze"))
    assert sum(r["total"] for r in tally) == expected


@SETTINGS
@given(st.lists(entry, min_size=1, max_size=25))
def test_histogram_counts_sum_to_present_values(spark, rows):
    df = to_frame(spark, rows)
    got = {}
    for r in histogram(df, ["height", "weight"]).collect():
        got[r["column_name"]] = got.get(r["column_name"], 0) + r["count"]
    for i, c in ((3, "height"), (4, "weight")):
        n = sum(1 for r in rows if not missing(r[i]))
        assert got.get(c, 0) == n


@SETTINGS
@given(st.lists(entry, min_size=1, max_size=25), st.integers(1, 7))
def test_repartitioning_changes_no_result(spark, rows, parts):
    df = to_frame(spark, rows)
    for fn in (lambda d: q.gold_table(d, k=2), lambda d: q.top_teams(d, 2),
               lambda d: entry_plans.clean_entries(d).filled):
        a = sorted(map(repr, fn(df).collect()))
        b = sorted(map(repr, fn(df.repartition(parts)).collect()))
        assert a == b
