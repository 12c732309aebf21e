"""Table profiling: shape, missing values, summaries, histograms, densities, box plots.

Every statistic is a distributed aggregate. Columns are unpivoted into ``(column_name, value)``
rows so that one aggregate covers all columns; per-column statistics tables are bounded by
the number of columns, which is what makes broadcasting them back safe.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import is_missing
from podium.operators.lookup import join_null_safe
from podium.operators.quantiles import MAX_GROUP_VALUES, approx_quantiles, exact_quantiles

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _missing(df: DataFrame, col: str, markers: Sequence[str] = ()) -> Column:
    t = dict(df.dtypes)[col]
    cond = is_missing(col) if t in ("double", "float") else F.col(col).isNull()
    for m in markers:
        cond = cond | F.coalesce(F.col(col) == F.lit(m), F.lit(False))
    return cond


def _long_numeric(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """``keys, column_name, value`` with every value as double and NaN as NULL."""
    typed = df.select(*keys, *[
        F.when(~is_missing(c), F.col(c).cast("double")).alias(c) if dict(df.dtypes)[c] in ("double", "float")
        else F.col(c).cast("double").alias(c)
        for c in cols
    ])
    return typed.unpivot(list(keys), list(cols), "column_name", "value")


def _order_by_position(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    pos = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return df.orderBy(*keys, pos)


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, SQL type, and the row, column and cell
    counts of the table (one counting job)."""
    n_cols = len(df.columns)
    meta = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.lit(t).alias("data_type"))
        for i, (c, t) in enumerate(df.dtypes)
    ])
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.explode(meta).alias("m"), "row_count").select(
        "m.column_name", "m.position", "m.data_type", "row_count",
        F.lit(n_cols).cast("bigint").alias("column_count"),
        (F.col("row_count") * n_cols).alias("cell_count"),
    ).orderBy("position")


def null_counts(df: DataFrame, markers: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Missing and present rows per column in one aggregate.

    Missing means null, NaN for floating columns, or one of ``markers[column]`` (e.g. the text
    ``NA``).
    """
    markers = markers or {}
    aggs = [F.count_if(_missing(df, c, markers.get(c, ()))).cast("bigint").alias(c) for c in df.columns]
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    counted = df.agg(*aggs)
    long = counted.unpivot(["_rows"], df.columns, "column_name", "missing")
    return _order_by_position(
        long.select("column_name", "missing", (F.col("_rows") - F.col("missing")).alias("present")), df.columns)


def _moments(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    return long.groupBy(*keys, "column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def describe_numeric(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = (),
    approx: bool = False,
    accuracy: int = 10_000,
    max_group_values: int = MAX_GROUP_VALUES,
) -> DataFrame:
    """count, mean, sample std, min, p25, p50, p75 and max per numeric column (per group of
    ``keys`` when given).

    Missing values are left out; std is NULL below two values; everything but count is NULL
    without values. Quartiles are exact and interpolated, or with ``approx`` taken from a
    sketch with rank error at most ``n / accuracy``. ``max_group_values`` is the distinct-value
    bound above which exact quartiles use range slices instead of one task per group.
    """
    keys = list(keys)
    long = _long_numeric(df, cols, keys)
    moments = _moments(long, keys)
    if approx:
        quart = approx_quantiles(long, [*keys, "column_name"], "value", QUARTILES, accuracy)
    else:
        quart = exact_quantiles(long, [*keys, "column_name"], "value", QUARTILES, max_group_values=max_group_values)
    quart = quart.drop("n")
    out = join_null_safe(moments, quart, [*keys, "column_name"], "left")
    out = out.select(*keys, "column_name", F.col("count").cast("bigint").alias("count"), "mean",
                     F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                     "min", "p25", "p50", "p75", "max")
    return _order_by_position(out, cols, keys)


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, distinct, top (most frequent, ties by smallest value) and freq per text column.

    Nulls are left out; values compare exactly.
    """
    long = df.select(*cols).unpivot([], list(cols), "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    summary = per_value.groupBy("column_name").agg(
        F.expr("sum(cnt) FILTER (WHERE value IS NOT NULL)").cast("bigint").alias("count"),
        F.count("value").cast("bigint").alias("distinct"),
        F.expr("min_by(value, struct(-cnt, value)) FILTER (WHERE value IS NOT NULL)").alias("top"),
        F.expr("max(cnt) FILTER (WHERE value IS NOT NULL)").cast("bigint").alias("freq"),
    )
    out = summary.select("column_name", F.coalesce("count", F.lit(0).cast("bigint")).alias("count"),
                         "distinct", "top", "freq")
    return _order_by_position(out, cols)


def _measure_stats(long: DataFrame) -> DataFrame:
    """Per column: n, min, max, std and exact quartiles of the present values."""
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.stddev_samp("value").alias("std"))
    quart = exact_quantiles(long, ["column_name"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    return moments.join(quart, "column_name", "left")


def histogram(df: DataFrame, cols: Sequence[str], max_bins: int = 50) -> DataFrame:
    """Equal-width, density-scaled histogram per column with an automatic bin count.

    B = ceil(range / (2 * IQR * n^(-1/3))) when the IQR is positive, else floor(sqrt(n)), and at
    most ``max_bins``; one bin when all values are equal. Every bin 1..B gets a row, empty or
    not; the maximum falls in the last bin.
    """
    long = _long_numeric(df, cols).where(F.col("value").isNotNull())
    stats = _measure_stats(long).where(F.col("n") > 0)
    iqr = F.col("q3") - F.col("q1")
    width = F.col("max") - F.col("min")
    bins = (F.when(width == 0, F.lit(1))
            .otherwise(F.least(F.lit(max_bins), F.when(iqr > 0, F.ceil(width / (2 * iqr * F.pow(F.col("n"), -1.0 / 3))))
                               .otherwise(F.floor(F.sqrt(F.col("n"))))))).cast("int")
    # One row per column: bounded by the column list, so broadcasting it is safe.
    stats = F.broadcast(stats.select("column_name", "n", "min", "max", bins.alias("bins")))
    binned = long.join(stats, "column_name").select(
        "column_name",
        F.when(F.col("max") == F.col("min"), F.lit(1))
        .otherwise(F.least(F.col("bins"), (F.lit(1) + F.floor((F.col("value") - F.col("min")) * F.col("bins")
                                                             / (F.col("max") - F.col("min")))).cast("int")))
        .alias("bin"),
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("column_name", "n", "min", "max", "bins",
                        F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    step = (F.col("max") - F.col("min")) / F.col("bins")
    count = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    lo = F.col("min") + (F.col("bin") - 1) * step
    hi = F.col("min") + F.col("bin") * step
    out = grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", F.col("bin").cast("int").alias("bin"), lo.alias("lo"), hi.alias("hi"), count.alias("count"),
        F.when(hi != lo, count / (F.col("n") * (hi - lo))).alias("density"),
    )
    return _order_by_position(out, cols, ["bin"]).select("column_name", "bin", "lo", "hi", "count", "density")


def density_curve(df: DataFrame, cols: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density per column on an evenly spaced grid.

    Bandwidth h = s * n^(-1/5) (s the sample standard deviation); the grid runs from
    min - 3h to max + 3h. Each distinct value contributes to every grid point through an
    array of kernel terms, and the terms are summed per (column, point) with partial
    aggregation, so no group is ever gathered in one place. Columns with fewer than two
    values or no spread give no rows.
    """
    long = _long_numeric(df, cols).where(F.col("value").isNotNull())
    counted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("w"))
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0))
    h = F.col("s") * F.pow(F.col("n"), -0.2)
    stats = stats.select("column_name", "n", h.alias("h"),
                         (F.col("min") - 3 * h).alias("x0"),
                         ((F.col("max") - F.col("min") + 6 * h) / (points - 1)).alias("dx"))
    # One row per column, bounded by the column list.
    stats = F.broadcast(stats)
    norm = 1.0 / math.sqrt(2 * math.pi)
    ks = F.sequence(F.lit(1), F.lit(points))
    terms = counted.join(stats, "column_name").select(
        "column_name",
        F.posexplode(F.transform(
            ks,
            lambda k: F.col("w") * F.exp(-F.pow((F.col("x0") + (k - 1) * F.col("dx") - F.col("value")) / F.col("h"), 2) / 2),
        )).alias("i", "term"),
    )
    sums = terms.groupBy("column_name", "i").agg(F.sum("term").alias("total"))
    out = sums.join(stats, "column_name").select(
        "column_name",
        (F.col("i") + 1).cast("int").alias("point"),
        (F.col("x0") + F.col("i") * F.col("dx")).alias("x"),
        (F.col("total") * norm / (F.col("n") * F.col("h"))).alias("density"),
    )
    return _order_by_position(out, cols, ["point"])


def box_stats(df: DataFrame, cols: Sequence[str], whis: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values within ``whis`` IQRs) and outlier counts per column."""
    long = _long_numeric(df, cols).where(F.col("value").isNotNull())
    stats = _measure_stats(long).select("column_name", "n", "q1", "median", "q3")
    stats = stats.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns({
        "_lo_fence": F.col("q1") - whis * F.col("iqr"),
        "_hi_fence": F.col("q3") + whis * F.col("iqr"),
    })
    # One row per column, bounded by the column list.
    fenced = long.join(F.broadcast(stats.select("column_name", "_lo_fence", "_hi_fence")), "column_name")
    tails = fenced.groupBy("column_name").agg(
        F.min(F.when(F.col("value") >= F.col("_lo_fence"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("_hi_fence"), F.col("value"))).alias("upper_whisker"),
        F.count_if(F.col("value") < F.col("_lo_fence")).cast("bigint").alias("low_outliers"),
        F.count_if(F.col("value") > F.col("_hi_fence")).cast("bigint").alias("high_outliers"),
    )
    present = stats.join(tails, "column_name", "left")
    out = present.select(
        "column_name", F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "iqr",
        "lower_whisker", "upper_whisker", "low_outliers", "high_outliers")
    # A column without values still gets its row: n = 0 and NULL statistics.
    empty = _long_numeric(df, cols).groupBy("column_name").agg(F.count("value").alias("_n")).where(F.col("_n") == 0)
    out = out.unionByName(empty.select(
        "column_name", F.lit(0).cast("bigint").alias("n"), *[F.lit(None).cast("double").alias(c) for c in (
            "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker")],
        F.lit(None).cast("bigint").alias("low_outliers"), F.lit(None).cast("bigint").alias("high_outliers")))
    return _order_by_position(out, cols)
