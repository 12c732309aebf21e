"""General relational operators: complete rows, lookups, tallies, running means, places and top-k.

They take column names and know nothing about the domain. Ties in every ordering are broken
by explicit key columns, ascending, so results are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.columns import is_missing
from podium.operators.lookup import materialize


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no null (or NaN) in any column."""
    conds = [
        ~is_missing(c) if t in ("double", "float") else F.col(c).isNotNull()
        for c, t in df.dtypes
    ]
    return df.where(reduce(lambda a, b: a & b, conds))


def lookup_join(df: DataFrame, dim: DataFrame, on: str | Sequence[str] | None = None, how: str = "inner") -> DataFrame:
    """Join a dimension table on its shared columns (a natural join when ``on`` is None).

    No broadcast hint is given: a dimension read from files has a known size and Spark
    broadcasts it by itself below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    if on is None:
        on = [c for c in df.columns if c in dim.columns]
    return df.join(dim, on, how)


def pair_by_position(df: DataFrame, x: str, y: str, tiebreak: str, position: str = "position") -> DataFrame:
    """Sort ``x`` and ``y`` apart (each descending, ties by ``tiebreak``) and pair them by rank.

    Row i holds the i-th largest ``x`` and the i-th largest ``y``, usually from different rows.
    Meant for aggregated input (one row per team): the ranking windows are global.
    """
    wx = Window.orderBy(F.desc_nulls_last(x), F.asc(tiebreak))
    wy = Window.orderBy(F.desc_nulls_last(y), F.asc(tiebreak))
    xs = df.select(F.row_number().over(wx).cast("bigint").alias(position), x)
    ys = df.select(F.row_number().over(wy).cast("bigint").alias(position), y)
    return xs.join(ys, position, "inner")


def category_tally(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    values: Sequence[str],
    total: str = "total",
) -> DataFrame:
    """One column per category value counting its rows per key, plus the row total, in a
    single aggregate (rather than one group-by per value)."""
    aggs = [F.count_if(F.col(col) == F.lit(v)).cast("bigint").alias(v.lower()) for v in values]
    aggs.append(F.count(F.lit(1)).alias(total))
    return df.groupBy(*keys).agg(*aggs)


def cumulative_mean(df: DataFrame, keys: Sequence[str], order: str, col: str, name: str = "mean") -> DataFrame:
    """For each key and ``order`` value, the mean of all rows up to and including it.

    Rows are first reduced to a sum and count per (keys, order) with partial aggregation;
    the running sums then run over that per-key series only, never over raw rows.
    """
    daily = df.groupBy(*keys, order).agg(F.sum(col).alias("_sum"), F.count(col).alias("_n"))
    upto = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select(*keys, order, F.sum("_sum").over(upto).alias("_s"), F.sum("_n").over(upto).alias("records"))
    return running.select(*keys, order, "records",
                          F.when(F.col("records") > 0, F.col("_s") / F.col("records")).alias(name))


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order``.

    Spark plans a ``row_number() <= k`` filter with a partial group limit before the
    shuffle, so each task ships at most ``k`` rows per group and a hot group costs no more
    than a cold one.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def union_by_name(a: DataFrame, b: DataFrame) -> DataFrame:
    """Stack two tables by column name, keeping duplicates; a column missing on one side is null."""
    return a.unionByName(b, allowMissingColumns=True)


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "place") -> DataFrame:
    """All rows numbered 1, 2, 3 and so on in a total ``order``.

    The rows are range-sorted over all tasks and stored with their number within their task; the
    tasks' sizes, one row each, then give where each task's numbers begin.
    """
    part, inside = F.shiftright("_row", 33), F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    rows = materialize(df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()), "sorted")
    sizes = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_begin"))
    placed = rows.withColumn("_part", part).join(F.broadcast(begins), "_part")
    return placed.select((F.col("_begin") + inside + 1).cast("bigint").alias(name), *df.columns)
