"""Filling missing measures from group statistics, level after level.

A cascade fills each missing value with a statistic (median or mean) of its group at the
finest level, then fills what is still missing from a coarser level whose statistic **includes
the values filled before**, and so on; finally an optional whole-table statistic fills what
remains. Present values never change, and a group whose key is null is never filled by that
level (it falls through to the next one).

Plan shape, whatever the table size:

1. One scan builds a histogram ``(finest keys, column, value) -> rows`` for all filled columns
   at once (an unpivot followed by a partially aggregated group-by).
2. Every level's statistic is computed from that histogram plus the fills of earlier levels,
   which are known exactly (a group's missing rows all receive the same value), so the data is
   never rescanned between levels and no group is ever gathered into one task.
3. The per-group fill values form one small table keyed by the finest keys; it is
   materialised, size-checked and joined back (broadcast when small), and each column
   becomes ``coalesce(value, fill)``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.lookup import MAX_BROADCAST_ROWS, attach, join_null_safe, materialize
from podium.operators.quantiles import MAX_GROUP_VALUES, exact_quantiles

_STATS = ("median", "mean")


class FillResult:
    """Output of :func:`fill_cascade`."""

    def __init__(self, filled: DataFrame, audit_builder):
        #: The input rows with missing values filled; same columns and row count.
        self.filled = filled
        self._audit_builder = audit_builder
        self._audit: DataFrame | None = None

    @property
    def audit(self) -> DataFrame:
        """``column_name, stage, missing``: missing rows per column before filling (stage
        ``raw``) and after each stage. Built on first use only."""
        if self._audit is None:
            self._audit = self._audit_builder()
        return self._audit


def _level_stat(dist: DataFrame, keys: Sequence[str], stats: Mapping[str, str], widest: int) -> DataFrame:
    """Statistic per (keys, column) over a weighted value distribution; null keys dropped."""
    keyed = dist.dropna(subset=list(keys)) if keys else dist
    medians = [c for c, s in stats.items() if s == "median"]
    mean = F.sum(F.col("_val") * F.col("_w")) / F.sum("_w")
    if widest <= MAX_GROUP_VALUES:
        # Every group's distinct values are bounded: medians and means in one aggregate.
        return keyed.groupBy(*keys, "_col").agg(
            F.when(F.col("_col").isin(medians), F.percentile("_val", 0.5, F.col("_w"))).otherwise(mean).alias("_stat"))
    parts = []
    if medians:
        q = exact_quantiles(keyed.where(F.col("_col").isin(medians)), [*keys, "_col"], "_val", {"_stat": 0.5},
                            weight="_w", widest=widest)
        parts.append(q.select(*keys, "_col", "_stat"))
    means = [c for c, s in stats.items() if s == "mean"]
    if means:
        parts.append(keyed.where(F.col("_col").isin(means)).groupBy(*keys, "_col").agg(mean.alias("_stat")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fill_cascade(
    df: DataFrame,
    stats: Mapping[str, str],
    levels: Sequence[tuple[str, Sequence[str]]],
    overall: Mapping[str, str] | None = None,
    overall_stage: str = "overall",
) -> FillResult:
    """Fill missing values of ``stats`` columns level by level, then ``overall`` columns from
    the whole table.

    ``stats`` maps column -> ``median`` or ``mean``; ``levels`` lists ``(stage_name, keys)``
    from finest to coarsest, each level's keys a subset of the first level's; ``overall`` maps
    column -> statistic for a final whole-table fill, recorded as ``overall_stage``. Columns
    must be numeric; NaN must already be null.
    """
    overall = dict(overall or {})
    for s in [*stats.values(), *overall.values()]:
        if s not in _STATS:
            raise ValueError(f"unknown statistic {s!r}; use one of {_STATS}")
    finest = list(levels[0][1]) if levels else []
    for name, keys in levels:
        if not set(keys) <= set(finest):
            raise ValueError(f"level {name!r} keys must be a subset of {finest}")
    cols = list(dict.fromkeys([*stats, *overall]))

    long = (df.select(*finest, *[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot(finest, cols, "_col", "_val"))
    hist = materialize(long.groupBy(*finest, "_col", "_val").agg(F.count(F.lit(1)).alias("_w")), "histogram")
    # Every table below derives from the histogram, so its row count (read from the stored
    # files' footers) bounds them all: within the broadcast limit they are joined map-side,
    # and it also bounds the distinct values of any group at any level (plus one fill value
    # per level).
    hist_rows = hist.count()
    small = hist_rows <= MAX_BROADCAST_ROWS
    if small:
        widest = hist_rows + len(levels)
    else:
        widest = hist.groupBy("_col").agg(F.countDistinct("_val").alias("d")).agg(F.max("d")).first()[0] or 0
        widest += len(levels)

    def side(d: DataFrame) -> DataFrame:
        return F.broadcast(d) if small else d

    present = hist.where(F.col("_val").isNotNull())
    miss0 = hist.where(F.col("_val").isNull()).select(*finest, "_col", F.col("_w").alias("_m"))
    miss = miss0
    misses = [("raw", miss0)]
    dist = present.where(F.col("_col").isin(list(stats)))
    fills = []
    for stage, keys in levels if stats else []:
        keys = list(keys)
        stat = _level_stat(dist, keys, stats, widest)
        got = miss.join(side(stat), [*keys, "_col"], "inner").where(F.col("_stat").isNotNull())
        fills.append(got.select(*finest, "_col", F.col("_stat").alias("_fill")))
        dist = dist.unionByName(got.select(*finest, "_col", F.col("_stat").alias("_val"), F.col("_m").alias("_w")))
        miss = join_null_safe(miss, side(got.select(*finest, "_col")), [*finest, "_col"], "left_anti")
        misses.append((stage, miss))

    filled = df
    if fills:
        fill_all = fills[0]
        for f in fills[1:]:
            fill_all = fill_all.unionByName(f)
        table = (fill_all.groupBy(*finest).pivot("_col", list(stats)).agg(F.first("_fill"))
                 .withColumnsRenamed({c: f"_fill_{c}" for c in stats}))
        filled = attach(filled, table, finest, how="left", null_safe=True)
        filled = filled.withColumns({c: F.coalesce(F.col(c), F.col(f"_fill_{c}")) for c in stats})
        filled = filled.drop(*[f"_fill_{c}" for c in stats])

    over_vals: dict[str, float | None] = {}
    if overall:
        over_present = present.where(F.col("_col").isin(list(overall)))
        med = [c for c, s in overall.items() if s == "median"]
        mean = [c for c, s in overall.items() if s == "mean"]
        rows = []
        if med:
            rows += exact_quantiles(over_present.where(F.col("_col").isin(med)), ["_col"], "_val",
                                    {"_stat": 0.5}, weight="_w", widest=widest).select("_col", "_stat").collect()
        if mean:
            rows += (over_present.where(F.col("_col").isin(mean)).groupBy("_col")
                     .agg((F.sum(F.col("_val") * F.col("_w")) / F.sum("_w")).alias("_stat")).collect())
        # One number per column, so it travels to the driver and back as a literal.
        over_vals = {r["_col"]: r["_stat"] for r in rows}
        filled = filled.withColumns({
            c: F.coalesce(F.col(c), F.lit(over_vals.get(c)).cast("double")) for c in overall
        })

    def audit() -> DataFrame:
        parts = [m.groupBy("_col").agg(F.sum("_m").alias("missing")).withColumn("stage", F.lit(stage))
                 for stage, m in misses]
        if overall:
            done = [c for c in overall if over_vals.get(c) is not None]
            last = miss.groupBy("_col").agg(F.sum("_m").alias("missing"))
            last = last.withColumn(
                "missing", F.when(F.col("_col").isin(done), F.lit(0).cast("bigint")).otherwise(F.col("missing")))
            parts.append(last.withColumn("stage", F.lit(overall_stage)))
        report = parts[0]
        for a in parts[1:]:
            report = report.unionByName(a)
        stages = ["raw", *[n for n, _ in (levels if stats else [])], *([overall_stage] if overall else [])]
        grid = (hist.select("_col").distinct()
                .withColumn("stage", F.explode(F.array(*[F.lit(s) for s in stages]))))
        return (grid.join(report, ["_col", "stage"], "left")
                .select(F.col("_col").alias("column_name"), "stage",
                        F.coalesce(F.col("missing"), F.lit(0)).cast("bigint").alias("missing")))

    return FillResult(filled, audit)


def fill_group_median(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """Fill missing ``col`` with the median of its group; a group without values stays missing."""
    return fill_cascade(df, {col: "median"}, [("group", list(keys))]).filled


def fill_group_mean(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """Fill missing ``col`` with the mean of its group; a group without values stays missing."""
    return fill_cascade(df, {col: "mean"}, [("group", list(keys))]).filled


def fill_global_median(df: DataFrame, col: str) -> DataFrame:
    """Fill missing ``col`` with the median of all present values."""
    return fill_cascade(df, {}, [], overall={col: "median"}).filled


def fill_errors(df: DataFrame, stats: Mapping[str, str], levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """How far each level's fill values miss values that are known.

    Every present value is compared with the statistic of the other present values in its group, the value it would
    get if it alone were missing. ``levels`` maps a level's name to its keys, the first level's keys including all
    others. Returns ``column_name, level, checked, mean_abs_error, rmse`` for every column and level; both errors
    are null where no group has two values. Columns must be numeric, with NaN already null.

    The rows are counted per value once. Without one value, the median of its group is one of at most three middle
    values of the whole group, or lies between two of them, so cumulative counts suffice and no value needs a pass of
    its own.
    """
    finest = list(next(iter(levels.values())))
    long = df.select(*finest, *(F.col(c).cast("double").alias(c) for c in stats)).unpivot(finest, list(stats), "column_name", "v")
    hist = materialize(long.where("v is not null").groupBy(*finest, "column_name", "v").agg(F.count(F.lit(1)).alias("w")), "histogram")
    keys = lambda some: F.struct(*(F.when(F.lit(k in some), F.col(k)).alias(k) for k in finest)) if finest else F.struct(F.lit(0))
    spread = hist.select("column_name", "v", "w", F.explode(F.array(*(F.struct(F.lit(name).alias("level"), keys(some).alias("group")) for name, some in levels.items()))).alias("x"))
    group = ["column_name", "level", "group"]
    counts = materialize(spread.groupBy("column_name", "x.level", "x.group", "v").agg(F.sum("w").alias("w")), "level-histogram")
    # a window over the distinct values of a group, not over its rows
    ordered = Window.partitionBy(*group).orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("upto", F.sum("w").over(ordered))
    totals = counts.groupBy(*group).agg(F.sum("w").alias("n"), F.sum(F.col("v") * F.col("w")).alias("total")).where("n > 1")
    # ranks of the two middle values among the other n - 1, counted from 1; both are one value if n is even
    low, high = F.floor(F.col("n") / 2), F.floor((F.col("n") + 1) / 2)
    at = lambda rank: F.max(F.when((F.col("upto") - F.col("w") < rank) & (F.col("upto") >= rank), F.col("v")))
    middles = ranked.join(totals, group).groupBy(*group).agg(at(low).alias("a"), at(low + 1).alias("b"), at(high).alias("c"), at(high + 1).alias("d"))
    # a value at or below a rank moves the others there down by one
    gone = F.col("upto")
    median = (F.when(low < gone, F.col("a")).otherwise(F.col("b")) + F.when(high < gone, F.col("c")).otherwise(F.col("d"))) / 2
    mean = (F.col("total") - F.col("v")) / (F.col("n") - 1)
    medians = [c for c, s in stats.items() if s == "median"]
    miss = F.col("v") - F.when(F.col("column_name").isin(medians), median).otherwise(mean)
    found = ranked.join(totals, group).join(middles, group).withColumn("miss", miss).groupBy("column_name", "level").agg(
        F.sum("w").alias("checked"), (F.sum(F.abs("miss") * F.col("w")) / F.sum("w")).alias("mean_abs_error"), F.sqrt(F.sum(F.col("miss") * F.col("miss") * F.col("w")) / F.sum("w")).alias("rmse"))
    every = df.sparkSession.createDataFrame([(c, level) for c in stats for level in levels], "column_name string, level string")
    return every.join(found, ["column_name", "level"], "left").withColumn("checked", F.coalesce("checked", F.lit(0)).cast("bigint"))
