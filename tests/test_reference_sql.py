"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from podium import jobs
from podium.plans.sql import reference_sql

from conftest import assert_same_rows, data_dir, duck

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    expected = duck(folder).execute(SQL[name]).fetchall()
    actual = df.collect()
    assert [c for c in df.columns] == [d[0] for d in duck(folder).execute(SQL[name]).description]
    assert_same_rows(actual, expected, name)
