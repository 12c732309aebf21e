"""Small hand-built inputs with known answers for cleaning, features, tallies and rankings.

All names, teams and codes below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium import schemas
from podium.operators.relational import complete_rows
from podium.plans import entries as entry_plans
from podium.plans import medals as medal_plans
from podium.plans import questions as q

NA = None
# entry_id is a test-only row key.
ROWS = [
    (1, 1, "Ada", "F", 20.0, 160.0, 50.0, "Alpha", "ALP", 1992, "Summer", "Run", "Gold"),
    (2, 2, "Bea", "F", 22.0, 170.0, 60.0, "Alpha", "ALP", 1992, "Summer", "Run", "Silver"),
    (3, 3, "Cleo", "F", NA, NA, NA, "Beta", "BET", 1992, "Summer", "Run", NA),
    (4, 4, "Dee", "F", 30.0, 195.0, 90.0, "Alpha-2", "ALP", 1992, "Winter", "Ice", "Gold"),
    (5, 5, "Eve", "F", 45.0, NA, NA, "Beta", "BET", 1996, "Summer", "Art", "Bronze"),
    (6, 6, "Sam", "M", 24.0, 205.0, 180.0, "Beta", "BET", 1996, "Summer", "Run", "Gold"),
    (7, 7, "Sam", "M", 26.0, 135.0, 40.0, "Gamma", "GMM", 1996, "Summer", "Run", "Bronze"),
    (8, 1, "Ada", "F", 24.0, 160.0, 52.0, "Beta", "BET", 1996, "Summer", "Swim", NA),
]


@pytest.fixture(scope="module")
def fixture_entries(spark):
    data = [
        (aid, name, sex, age, h, w, team, noc, f"{year} {season}", year, season, "City", sport, f"{sport} event", medal, eid)
        for eid, aid, name, sex, age, h, w, team, noc, year, season, sport, medal in ROWS
    ]
    schema = T.StructType(schemas.ATHLETE_EVENTS.fields + [T.StructField("entry_id", T.LongType())])
    return spark.createDataFrame(data, schema)


@pytest.fixture(scope="module")
def regions(spark):
    return spark.createDataFrame([("ALP", "Alpha, North", None), ("BET", None, None)], schemas.NOC_REGIONS)


@pytest.fixture(scope="module")
def standings(spark):
    return spark.createDataFrame(
        [(1, "Alpha", 3, 2, 1, 6, 1), (2, "Delta", 0, 1, 0, 1, 2)], schemas.MEDAL_STANDINGS)


def by_entry(df):
    return {r["entry_id"]: r for r in df.collect()}


def test_two_level_fill_sees_first_level_values(fixture_entries):
    cleaned = by_entry(entry_plans.clean_entries(fixture_entries).filled)
    assert (cleaned[3]["weight"], cleaned[3]["height"], cleaned[3]["age"]) == (55.0, 165.0, 24.0)
    # Raw statistics by sex would give 56 and 171.25; the cascade sees entry 3's fill.
    assert (cleaned[5]["weight"], cleaned[5]["height"]) == (55.0, 170.0)
    assert cleaned[1]["weight"] == 50.0 and cleaned[6]["height"] == 205.0


def test_fill_without_age_leaves_age(fixture_entries):
    cleaned = by_entry(entry_plans.clean_entries(fixture_entries, fill_age=False).filled)
    assert cleaned[3]["age"] is None
    assert cleaned[3]["weight"] == 55.0


def test_fill_audit_never_rises(fixture_entries):
    audit = {(r["column_name"], r["stage"]): r["missing"]
             for r in entry_plans.clean_entries(fixture_entries).audit.collect()}
    assert audit[("weight", "raw")] == 2 and audit[("weight", "sex_sport")] == 1 and audit[("weight", "sex")] == 0
    assert audit[("age", "raw")] == 1 and audit[("age", "sex")] == 1 and audit[("age", "age")] == 0


def test_bmi_scales(fixture_entries):
    cleaned = entry_plans.clean_entries(fixture_entries).filled
    assert by_entry(medal_plans.add_bmi(cleaned))[1]["bmi"] == pytest.approx(0.1953125)
    assert by_entry(medal_plans.add_bmi(cleaned, standard=True))[1]["bmi"] == pytest.approx(19.53125)


def test_complete_rows_before_and_after_cleaning(fixture_entries):
    raw = fixture_entries.drop("entry_id")
    assert complete_rows(raw).count() == 5
    assert complete_rows(entry_plans.clean_entries(raw).filled).count() == 6


def test_medal_regions_drop_unknown_codes(fixture_entries, regions):
    rows = medal_plans.medal_regions(fixture_entries, regions).collect()
    assert len(rows) == 5
    assert all(r["noc"] != "GMM" for r in rows)
    assert any(r["noc"] == "BET" and r["region"] is None for r in rows)


def test_tallies_and_integrated_table(fixture_entries, regions, standings):
    tally = {(r["noc"], r["year"]): (r["gold"], r["silver"], r["bronze"], r["total"])
             for r in medal_plans.medal_tally(fixture_entries).collect()}
    assert tally[("ALP", 1992)] == (2, 1, 0, 3)
    assert tally[("BET", 1996)] == (1, 0, 1, 2)
    integrated = medal_plans.integrate_medals(fixture_entries, regions, standings).collect()
    assert len(integrated) == 7
    assert sum(r["year"] is None for r in integrated) == 2
    dated = medal_plans.integrate_medals(fixture_entries, regions, standings, keep_year=True).collect()
    assert sum(r["year"] == 2021 for r in dated) == 2


def test_integrated_team_counts(fixture_entries, regions, standings):
    def top(by_medals):
        rows = medal_plans.integrated_team_weights(fixture_entries, regions, standings, by_medals)
        return {r["team"]: r["m"] for r in rows.groupBy("team").agg(F.sum("weight").alias("m")).collect()}

    assert top(False) == {"Alpha": 3, "Beta": 2, "Alpha-2": 1, "Delta": 1}
    assert top(True)["Alpha"] == 8


def test_career_totals_by_name_and_by_id(fixture_entries):
    cleaned = entry_plans.clean_entries(fixture_entries).filled
    featured = medal_plans.add_features(cleaned, fixture_entries)
    assert {r["all_time_total"] for r in featured.where("name = 'Sam'").collect()} == {2}
    by_id = {r["athlete_id"]: r["all_time_total"] for r in medal_plans.career_totals_by_athlete(fixture_entries).collect()}
    assert by_id[6] == 1 and by_id[7] == 1


def test_top_athletes_repeats_a_name_per_team(fixture_entries):
    rows = q.top_athletes(fixture_entries, k=10).collect()
    assert [(r["name"], r["team"]) for r in rows[:2]] == [("Sam", "Beta"), ("Sam", "Gamma")]
    assert [r["name"] for r in q.top_athletes_by_name(fixture_entries).collect()][0] == "Sam"


def test_pairing_by_team_and_by_position(fixture_entries):
    cleaned = entry_plans.clean_entries(fixture_entries).filled
    by_team = q.measure_vs_medals(cleaned, "Run", "height", "avg_height").collect()
    assert sorted((r["avg_height"], r["medals"]) for r in by_team) == [(135.0, 1), (165.0, 2), (205.0, 1)]
    by_pos = q.measure_vs_medals(cleaned, "Run", "height", "avg_height", pairing="position").collect()
    assert [(r["avg_height"], r["medals"]) for r in by_pos] == [(205.0, 2), (165.0, 1), (135.0, 1)]


def test_all_entries_or_medallists_only(fixture_entries):
    cleaned = medal_plans.add_bmi(entry_plans.clean_entries(fixture_entries).filled)
    every = {r["team"]: r["medals"] for r in
             q.measure_vs_medals(cleaned, "Run", "bmi", "avg_bmi", medalists_only=False).collect()}
    only = {r["team"]: r["medals"] for r in q.measure_vs_medals(cleaned, "Run", "bmi", "avg_bmi").collect()}
    assert every["Beta"] == 2 and only["Beta"] == 1


def test_gold_table_hides_counts_outside_their_top(spark):
    rows = [(1, "A1", "M", 20.0, 180.0, 80.0, "A", "AAA", "2000 Summer", 2000, "Summer", "C", "Run", "Run event", m)
            for m in ("Gold", "Gold", "Silver")]
    rows += [(2, "B1", "M", 20.0, 180.0, 80.0, "B", "BBB", "2000 Summer", 2000, "Summer", "C", "Run", "Run event", m)
             for m in ("Silver", "Silver")]
    df = spark.createDataFrame(rows, schemas.ATHLETE_EVENTS)
    assert [tuple(r) for r in q.gold_table(df, k=1).collect()] == [("A", 2, None, None)]
    assert [tuple(r) for r in q.gold_table(df, k=1, complete=True).collect()] == [("A", 2, 1, 0)]


def test_leader_sports_counts_both_seasons(fixture_entries):
    rows = q.leader_sports(fixture_entries, "Summer").collect()
    # Alpha and Beta tie on Summer medals (2 each); the tie goes to Alpha.
    assert {(r["team"], r["sport"], r["medals"]) for r in rows} == {("Alpha", "Run", 2)}
    assert q.leader_sports(fixture_entries, team=rows[0]["team"]).collect() == rows


def test_outliers_listed_under_each_rule(fixture_entries):
    rows = q.outlier_entries(fixture_entries).collect()
    assert sorted(r["rule"] for r in rows if r["name"] == "Sam") == ["height_gt_200", "height_lt_140", "weight_gt_175"]
    assert [r["name"] for r in rows if r["rule"] == "age_gt_40"] == ["Eve"]


def test_single_level_fills(fixture_entries):
    from podium.operators.impute import fill_global_median, fill_group_mean, fill_group_median

    by_median = by_entry(fill_group_median(fixture_entries, "weight", ["sex", "sport"]))
    by_mean = by_entry(fill_group_mean(fixture_entries, "height", ["sex", "sport"]))
    overall = by_entry(fill_global_median(fixture_entries, "age"))
    assert by_median[3]["weight"] == 55.0 and by_median[5]["weight"] is None
    assert by_mean[3]["height"] == 165.0 and by_mean[5]["height"] is None
    assert overall[3]["age"] == 24.0 and overall[1]["age"] == 20.0
