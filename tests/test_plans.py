"""Physical plan shape: built-in expressions only, filters and pruning reach the scans,
and hot-path joins of derived tables are broadcast only behind a size check."""

from __future__ import annotations

import contextlib
import io

import pytest

from podium import jobs
from podium.plans import questions

from conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

CHECKED = [
    "top_teams_summer", "gold_table", "medal_tally", "integrate_medals", "clean_entries", "add_features",
    "describe_numeric", "describe_categorical", "histogram", "density_curve", "box_stats", "score_sentiment",
    "match_topics", "latest_per_run", "frequent_athlete_history", "top_athletes", "association",
]


def plan_of(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize("name", CHECKED)
def test_no_python_in_plans(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_filters_and_columns_reach_the_scan(spark):
    plan = plan_of(jobs.top_teams_summer(spark, data_dir("sf0.001")))
    assert "EqualTo(season,Summer)" in plan
    assert "ReadSchema: struct<team:string,season:string,medal:string>" in plan


def test_tally_reads_three_columns(spark):
    plan = plan_of(jobs.medal_tally(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<noc:string,year:int,medal:string>" in plan


def test_top_k_is_planned_as_distributed_top_k(spark):
    plan = plan_of(jobs.top_athletes_by_name(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_fill_values_are_broadcast(spark):
    plan = plan_of(jobs.clean_entries(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_per_run_limit_is_applied_before_the_shuffle(spark):
    plan = plan_of(jobs.latest_per_run(spark, data_dir("sf0.001")), "extended")
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [jobs.latest_per_run, jobs.topic_daily_volume])
def test_run_window_reaches_the_posts_scan(spark, job):
    pushed = [line for line in plan_of(job(spark, data_dir())).splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(created_at" in line and "LessThan(created_at" in line for line in pushed)


def test_association_sees_a_constant_measure_through_summing_errors(spark):
    from podium.plans.questions import association

    flat = [(sum([526 / 3] * n) / n, n) for n in (1, 3, 7, 11)]
    row = association(spark.createDataFrame(flat, "x double, y long"), "x", "y").first()
    assert (row["n"], row["r"], row["slope"]) == (4, None, None)
    row = association(spark.createDataFrame([(1.0, 2), (2.0, 4), (3.0, 6)], "x double, y long"), "x", "y").first()
    assert row["r"] == pytest.approx(1) and row["slope"] == pytest.approx(2)


def test_registry_shuffles_no_entry_once_per_counted_column(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(questions, "materialize", lambda df, name: stored.append(df) or df)
    jobs.athlete_registry(spark, data_dir("sf0.001"))
    assert len(stored) == 1 and "Expand" not in plan_of(stored[0])
