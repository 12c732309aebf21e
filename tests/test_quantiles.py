"""Exact quantiles (both strategies) against numpy, and the approximate ones against their bound."""

from __future__ import annotations

import math

import numpy as np
import pytest

from podium import jobs
from podium.operators.quantiles import approx_quantiles, exact_quantiles
from podium.sources.tables import entries

from conftest import data_dir

PROBS = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "p100": 1.0}


def frame(spark):
    rng = np.random.default_rng(7)
    rows = []
    # One hot group holding most rows, a few small ones, a null key, repeats and NaN.
    for g, n in (("hot", 3000), ("a", 7), ("b", 1), ("c", 2), (None, 5)):
        for v in rng.integers(0, 400, n):
            rows.append((g, float(v)))
    rows += [("a", float("nan")), ("a", None), ("d", None)]
    return spark.createDataFrame(rows, "g string, v double"), rows


def expected(rows):
    out = {}
    for g in {r[0] for r in rows}:
        vals = np.array([v for k, v in rows if k == g and v is not None and not math.isnan(v)])
        if len(vals):
            out[g] = {name: float(np.percentile(vals, q * 100, method="linear")) for name, q in PROBS.items()}
    return out


@pytest.mark.parametrize("max_group_values", [10**6, 0])
def test_exact_quantiles_both_ways(spark, max_group_values):
    df, rows = frame(spark)
    got = exact_quantiles(df, ["g"], "v", PROBS, max_group_values=max_group_values, n_slices=5).collect()
    want = expected(rows)
    assert {r["g"] for r in got} == set(want)
    for r in got:
        for name in PROBS:
            assert r[name] == pytest.approx(want[r["g"]][name], abs=1e-9), (r["g"], name)


def test_weighted_quantiles_equal_repeated_rows(spark):
    weighted = spark.createDataFrame([("x", 1.0, 3), ("x", 2.0, 1), ("x", 10.0, 2)], "g string, v double, w long")
    plain = [1.0, 1.0, 1.0, 2.0, 10.0, 10.0]
    for limit in (10**6, 0):
        r = exact_quantiles(weighted, ["g"], "v", {"m": 0.5, "q": 0.75}, weight="w", max_group_values=limit).first()
        assert r["m"] == np.percentile(plain, 50) and r["q"] == np.percentile(plain, 75) and r["n"] == 6


def test_global_quantiles(spark):
    df, rows = frame(spark)
    vals = [v for _, v in rows if v is not None and not math.isnan(v)]
    for limit in (10**6, 0):
        r = exact_quantiles(df, [], "v", {"m": 0.5}, max_group_values=limit).first()
        assert r["m"] == np.percentile(vals, 50)


def rank_bounds(vals, q):
    n = len(vals)
    s = sorted(vals)
    pos = 1 + q * (n - 1)
    lo = max(1, math.floor(pos - 0.01 * n))
    hi = min(n, math.ceil(pos + 0.01 * n))
    return s[lo - 1], s[hi - 1]


def test_approx_within_one_percent_rank(spark):
    df, rows = frame(spark)
    got = approx_quantiles(df, ["g"], "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).collect()
    for r in got:
        vals = [v for k, v in rows if k == r["g"] and v is not None and not math.isnan(v)]
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            lo, hi = rank_bounds(vals, q)
            assert lo <= r[name] <= hi


def test_approx_describe_and_weight_medians_on_tables(spark):
    for scale in ("sf0.001", "odd"):
        folder = data_dir(scale)
        raw = entries(spark, folder)
        cols = {c: [v for (v,) in raw.select(c).collect() if v is not None and not (isinstance(v, float) and math.isnan(v))]
                for c in ("athlete_id", "age", "height", "weight", "year")}
        for r in jobs.approx_describe_numeric(spark, folder).collect():
            vals = cols[r["column_name"]]
            assert r["count"] == len(vals)
            assert r["mean"] == pytest.approx(float(np.mean(vals)), rel=1e-9)
            for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
                lo, hi = rank_bounds(vals, q)
                assert lo <= r[name] <= hi
        groups = {}
        for sex, sport, w in raw.select("sex", "sport", "weight").collect():
            groups.setdefault((sex, sport), [])
            if w is not None:
                groups[(sex, sport)].append(w)
        got = jobs.approx_weight_medians(spark, folder).collect()
        assert len(got) == len(groups)
        for r in got:
            vals = groups[(r["sex"], r["sport"])]
            assert r["n"] == len(vals)
            if not vals:
                assert r["median_weight"] is None
            else:
                lo, hi = rank_bounds(vals, 0.5)
                assert lo <= r["median_weight"] <= hi


def test_describe_takes_the_same_values_through_range_slices(spark):
    from podium import schemas
    from podium.operators.profile import describe_numeric

    raw = entries(spark, data_dir("odd"))
    for keys in ([], ["sex"]):
        fast = describe_numeric(raw, schemas.NUMERIC_ENTRY_COLUMNS, keys=keys).collect()
        sliced = describe_numeric(raw, schemas.NUMERIC_ENTRY_COLUMNS, keys=keys, max_group_values=0).collect()
        assert sorted(map(repr, fast)) == sorted(map(repr, sliced))
