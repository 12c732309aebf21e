"""Stored tables: size-checked broadcasts and the removal of tables that are no longer needed."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from podium.operators import lookup
from podium.session import checkpoint_dir


def _tables(spark, name: str) -> list[str]:
    return glob.glob(os.path.join(checkpoint_dir(spark).removeprefix("file:"), "podium-tables", f"{name}-*"))


def test_few_but_wide_rows_are_not_broadcast(spark):
    # random texts, since repeated ones would be stored small
    wide = spark.range(40).select("id", F.array_join(F.transform(F.sequence(F.lit(1), F.lit(20_000)), lambda i: F.sha2((F.col("id") * 100_000 + i).cast("string"), 256)), "").alias("text"))
    side, small = lookup.broadcast_if_small(wide)
    assert not small and lookup.broadcast_if_small(wide.select("id"))[1]
    rows = spark.range(50)
    joined = lookup.attach(rows, wide.select("id", "text"), ["id"])
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().sparkPlan().toString()
    assert joined.where("text is not null").count() == 40 and side.count() == 40


def test_tables_on_the_way_are_deleted(spark):
    def build():
        step = lookup.materialize(spark.range(10), "on-the-way")
        inner = lookup.materialize_last(spark, lambda: lookup.materialize(step.where("id > 2"), "deeper"), "inner-result")
        assert not _tables(spark, "deeper") and len(_tables(spark, "inner-result")) == 1
        return inner.join(step, "id")

    assert lookup.materialize_last(spark, build, "whole-result").count() == 7
    assert not _tables(spark, "on-the-way") and not _tables(spark, "inner-result") and len(_tables(spark, "whole-result")) == 1
    lookup.materialize(spark.range(1), "kept-table")
    assert len(_tables(spark, "kept-table")) == 1
