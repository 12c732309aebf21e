"""Exact and approximate quantiles per group, at any scale.

Exact quantiles interpolate linearly: the q-quantile of n sorted values v1..vn sits at
position ``1 + q(n - 1)``. They are computed from the table of distinct values with their
multiplicities, which partial aggregation builds before any shuffle:

* When every group has at most ``max_group_values`` distinct values (ages, body measures,
  years), Spark's ``percentile`` with a frequency column finishes each group in one task with
  memory bounded by that checked number.
* Otherwise (identifiers, continuous measures at scale) the distinct values are range
  partitioned into balanced slices, the slice holding each wanted rank is found from per-slice
  counts, and only those slices are ranked. No task ever holds a whole large group.

Approximate quantiles use Spark's ``percentile_approx`` sketch, whose rank error is at most
``n / accuracy``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.columns import is_missing
from podium.operators.lookup import MAX_BROADCAST_ROWS, join_null_safe, materialize
from podium.session import shuffle_partitions

#: Distinct values a single group may hold before the range-sliced path is used instead.
MAX_GROUP_VALUES = 1_000_000

_ALL = "_all_rows"


def _present(df: DataFrame, value: str) -> Column:
    if dict(df.dtypes)[value] in ("double", "float"):
        return ~is_missing(value)
    return F.col(value).isNotNull()


def counted_values(df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """Distinct present values of ``value`` per group with their multiplicity ``_w``.

    ``weight`` optionally gives each input row a positive integer multiplicity.
    """
    w = F.lit(1) if weight is None else F.col(weight)
    return (df.where(_present(df, value))
            .groupBy(*keys, value)
            .agg(F.sum(w).cast("bigint").alias("_w")))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    weight: str | None = None,
    max_group_values: int = MAX_GROUP_VALUES,
    n_slices: int | None = None,
    widest: int | None = None,
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group.

    Returns ``keys`` + ``n`` (present values, weighted) + one double column per name in
    ``probs``. Groups without any present value are absent. Missing values (null, NaN) are
    left out.

    ``widest`` is a caller-proven upper bound on the distinct values of any one group; when
    given, the input is not materialised and measured again.
    """
    keys = list(keys)
    if not keys:
        df = df.withColumn(_ALL, F.lit(0))
        keys_eff = [_ALL]
    else:
        keys_eff = keys
    counted = counted_values(df, keys_eff, value, weight)
    if widest is None:
        counted = materialize(counted)
        widest = counted.groupBy(*keys_eff).count().agg(F.max("count")).first()[0]
    if widest is None or widest <= max_group_values:
        result = _quantiles_in_group(counted, keys_eff, value, probs)
    else:
        result = _quantiles_by_slices(counted, keys_eff, value, probs, n_slices)
    return result.drop(_ALL) if not keys else result


def _quantiles_in_group(counted: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float]) -> DataFrame:
    names = list(probs)
    agg = counted.groupBy(*keys).agg(
        F.sum("_w").cast("bigint").alias("n"),
        F.percentile(F.col(value).cast("double"), [float(probs[n]) for n in names], F.col("_w")).alias("_q"),
    )
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _quantiles_by_slices(
    counted: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float], n_slices: int | None
) -> DataFrame:
    spark = counted.sparkSession
    parts = n_slices or shuffle_partitions(spark)
    ranged = materialize(
        counted.repartitionByRange(parts, *keys, value).withColumn("_slice", F.spark_partition_id())
    )
    # Per-slice counts: at most (slices + groups) rows, so the ordering windows stay small.
    slices = ranged.groupBy(*keys, "_slice").agg(F.sum("_w").alias("_sn"))
    upto = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, 0)
    slices = materialize(
        slices.withColumn("_end", F.sum("_sn").over(upto))
        .withColumn("_start", F.col("_end") - F.col("_sn"))
        .withColumn("n", F.sum("_sn").over(Window.partitionBy(*keys)))
    )
    # The slice table has at most (slices + groups) rows and bounds every lookup derived from
    # it; counted from its footers, it decides whether those lookups go out as broadcasts.
    bounded = slices.count() * max(2, 2 * len(probs)) <= MAX_BROADCAST_ROWS

    def side(d: DataFrame) -> DataFrame:
        return F.broadcast(d) if bounded else d

    wanted = F.array(*[F.struct(F.lit(name).alias("_name"), F.lit(float(q)).alias("_q")) for name, q in probs.items()])
    targets = (slices.select(*keys, "n").distinct()
               .select(*keys, "n", F.explode(wanted).alias("_t"))
               .select(*keys, "n", F.col("_t._name").alias("_name"),
                       (F.lit(1.0) + F.col("_t._q") * (F.col("n") - 1)).alias("_pos")))
    targets = targets.withColumn(
        "_rank", F.explode(F.array_distinct(F.array(F.floor("_pos").cast("bigint"), F.ceil("_pos").cast("bigint")))))
    located = join_null_safe(
        targets, slices.select(*keys, "_slice", "_start", "_end"), keys,
        extra=lambda l, r: (l["_rank"] > r["_start"]) & (l["_rank"] <= r["_end"]),
    ).select(*keys, "n", "_name", "_pos", "_rank", "_slice")
    # Only the slices holding a wanted rank are ranked value by value.
    needed_slices = located.select(*keys, "_slice").distinct()
    starts = join_null_safe(needed_slices, slices.select(*keys, "_slice", "_start").withColumnRenamed("_slice", "_s2"),
                      keys, extra=lambda l, r: l["_slice"] == r["_s2"]).drop("_s2")
    hits = join_null_safe(ranged, side(starts.withColumnRenamed("_slice", "_s3")), keys,
                    extra=lambda l, r: l["_slice"] == r["_s3"]).drop("_s3")
    within = Window.partitionBy(*keys, "_slice").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    hits = (hits.withColumn("_hi", F.col("_start") + F.sum("_w").over(within))
            .withColumn("_lo", F.col("_hi") - F.col("_w"))
            .select(*keys, "_slice", "_lo", "_hi", F.col(value).cast("double").alias("_v")))
    found = join_null_safe(
        hits.withColumnRenamed("_slice", "_s4"), side(located), keys,
        extra=lambda l, r: (l["_s4"] == r["_slice"]) & (r["_rank"] > l["_lo"]) & (r["_rank"] <= l["_hi"]),
    )
    per_q = found.groupBy(*keys, "n", "_name", "_pos").agg(
        F.min_by("_v", "_rank").alias("_vlo"), F.max_by("_v", "_rank").alias("_vhi"))
    lower, higher = F.floor("_pos"), F.ceil("_pos")
    per_q = per_q.withColumn(
        "_val",
        F.when(lower == higher, F.col("_vlo"))
        .otherwise((higher - F.col("_pos")) * F.col("_vlo") + (F.col("_pos") - lower) * F.col("_vhi")),
    )
    names = list(probs)
    wide = per_q.groupBy(*keys, "n").pivot("_name", names).agg(F.first("_val"))
    return wide.select(*keys, F.col("n").cast("bigint").alias("n"), *names)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per group with Spark's mergeable sketch.

    Each reported quantile is a present value whose rank is within ``n / accuracy`` of the
    exact rank; memory per group is bounded by ``accuracy``, whatever the group size.
    Returns ``keys`` + ``n`` + one column per name; missing values are left out.
    """
    names = list(probs)
    present = df.where(_present(df, value))
    agg = present.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), [float(probs[n]) for n in names], accuracy).alias("_q"),
    )
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
