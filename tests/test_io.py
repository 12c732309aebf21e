"""File formats, validation and the batch job's outputs.

Every file written here is made up for the test.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from podium import jobs, schemas
from podium.plans import entries as entry_plans

from conftest import data_dir


def test_validation_quarantines_with_first_reason(spark):
    # Made-up rows, each breaking one rule.
    good = (1, "A", "M", 20.0, 180.0, 80.0, "T", "TTT", "2000 Summer", 2000, "Summer", "C", "S", "E", "NA")
    bad = [
        (None,) + good[1:],
        good[:2] + ("X",) + good[3:],
        good[:10] + ("Spring",) + good[11:],
        good[:14] + ("Tin",),
        good[:8] + ("2000  Summer",) + good[9:],
        good[:4] + (-1.0,) + good[5:],
    ]
    df = spark.createDataFrame([good, *bad], schemas.ATHLETE_EVENTS)
    valid, rejected = entry_plans.split_valid(df)
    assert valid.count() == 1 and valid.first()["medal"] is None
    assert sorted(r["reason"] for r in rejected.collect()) == sorted(
        ["missing athlete_id", "bad sex", "bad season", "bad medal", "bad games", "bad height"])


def test_load_entries_writes_both_tables(spark, scratch_dir):
    folder = data_dir("odd")
    valid = jobs.load_entries(spark, folder, scratch_dir)
    raw = spark.read.parquet(f"{folder}/athlete_events.parquet").count()
    quarantined = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert valid.count() + quarantined.count() == raw
    assert valid.where(F.isnan("age") | (F.col("medal") == "NA")).count() == 0


def test_session_folders(spark):
    from podium.session import checkpoint_dir, output_dir, shuffle_partitions

    base = checkpoint_dir(spark)
    assert "checkpoints" in base
    a, b = output_dir(spark, "job"), output_dir(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)
    assert shuffle_partitions(spark) == 8
