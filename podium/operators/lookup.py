"""Materialising derived tables and joining them with a checked broadcast.

A statistics table derived from a large input (group medians, per-name totals) is usually tiny,
but its size is only known once it exists. :func:`materialize` writes it once as a parquet
table in the session's shared checkpoint folder and reads it back: the lineage is cut (a lost
executor never re-runs the aggregation), the work runs once (a reliable ``checkpoint()``
would compute it twice), and the planner sees the table's real size. :func:`attach` then
looks at the stored size and rows (from the files and their footers) and broadcasts the table only
when both are within their limits; beyond that it leaves the join to a shuffle with adaptive skew
splitting, so nothing unbounded is ever shipped to every executor.

A stored table also needs no shuffle files any more, so these are given up at once. A job that stores many
tables on its way to a result wraps them in :func:`materialize_last`, which deletes them afterwards.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.session import checkpoint_dir

#: Largest derived table broadcast to every executor, in rows and in bytes as stored.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32_000_000

#: Tables stored inside the innermost :func:`materialize_last`.
_stored: ContextVar[list[str] | None] = ContextVar("stored", default=None)


#: How tables are stored: queries leave no shuffle files behind, and Python tasks get their rows in batches of a
#: few megabytes, however long the texts are.
_STORE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


@contextmanager
def _settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Compute ``df`` once into a new parquet table in the shared folder; return the stored copy."""
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "podium-tables", f"{name}-{uuid.uuid4().hex}")
    with _settings(spark, _STORE_SETTINGS):
        df.write.parquet(path)
    if (stored := _stored.get()) is not None:
        stored.append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_last(spark: SparkSession, build: Callable[[], DataFrame], name: str = "table") -> DataFrame:
    """:func:`materialize` what ``build()`` returns, then delete the tables that were stored on the way there."""
    stored: list[str] = []
    token = _stored.set(stored)
    try:
        result = build()
        _stored.reset(token)
        return materialize(result, name)
    finally:
        if _stored.get() is stored:
            _stored.reset(token)
        for path in stored:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def hint_if_small(stored: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """A stored table, with a broadcast hint when its files are within both limits."""
    size = int(stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    small = size <= max_bytes and stored.count() <= max_rows
    return (F.broadcast(stored) if small else stored), small


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Materialise ``df``; return it with a broadcast hint when it is small, and whether it is."""
    return hint_if_small(materialize(df), max_rows)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", extra=None) -> DataFrame:
    """Join on ``keys`` with ``<=>`` (a null key meets a null key), keeping ``left``'s key columns.

    ``extra(left, right)`` may add a further condition; in it, ``right``'s keys are named
    ``_r_<key>``.
    """
    r = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond: Column | None = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    if extra is not None:
        cond = extra(left, r) if cond is None else cond & extra(left, r)
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def attach(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a derived lookup table onto ``df`` by ``keys``.

    The lookup is materialised and broadcast when it is small (see module notes). With
    ``null_safe`` the keys match with ``<=>`` and the lookup's key columns are dropped.
    """
    side, _ = broadcast_if_small(lookup, max_broadcast_rows)
    added = [c for c in lookup.columns if c not in keys]
    if not null_safe:
        joined = df.join(side, list(keys), how)
    else:
        joined = join_null_safe(df, side, keys, how)
    return joined.select(*df.columns, *added)
