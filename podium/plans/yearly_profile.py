"""Profile of numeric columns that is kept up as new years arrive.

Each year's entries are summed up once as value counts, stored in a partition of their own. Counts of different
years add up, so the exact profile of all entries up to any year follows from the stored counts alone: a new year
never reads older entries, and a rerun replaces the year's partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.columns import clean_measure

MEASURES = ("height", "weight", "age")
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def store_value_counts(entries: DataFrame, path: str, cols: Sequence[str] = MEASURES) -> None:
    """Replace the value counts of every year in ``entries``; a column without values keeps a row that counts 0."""
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), clean_measure(c).cast("double").alias("value")) for c in cols)))
    counts = entries.select("year", values.alias("v")).groupBy("year", "v.column_name", "v.value").agg(F.count("v.value").alias("n"))
    empty = counts.select("year").distinct().select("year", F.explode(F.array(*map(F.lit, cols))).alias("column_name"), F.lit(None).cast("double").alias("value"), F.lit(0).cast("bigint").alias("n"))
    every = counts.where("value is not null").unionByName(empty)
    every.repartition("year").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path)


def profile_by_year(spark: SparkSession, path: str) -> DataFrame:
    """Summary of all values up to each stored year, per column, from the value counts in ``path``.

    The work depends on the numbers of years and distinct values, not on the number of entries.
    """
    counts = spark.read.schema("column_name string, value double, n bigint, year int").parquet(path)
    years = counts.groupBy("year", "column_name").agg(F.sum("n").alias("added"))
    values = counts.where("value is not null").select("column_name", "value").distinct()
    upto_year = Window.partitionBy("column_name", "value").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    grid = years.select("year", "column_name").join(values, "column_name").join(counts, ["year", "column_name", "value"], "left")
    held = grid.withColumn("n", F.sum(F.coalesce("n", F.lit(0))).over(upto_year)).where("n > 0")

    whole = Window.partitionBy("year", "column_name")
    ranked = held.select("*", F.sum("n").over(whole.orderBy("value")).alias("last"), F.sum("n").over(whole).alias("count"),
                         (F.sum(F.col("value") * F.col("n")).over(whole) / F.sum("n").over(whole)).alias("mean"))

    def quantile(q: float) -> F.Column:
        place = 1 + F.lit(q) * (F.col("count") - 1)
        at = lambda rank: F.min(F.when(F.col("last") >= rank, F.col("value")))
        low, high = at(F.floor(place)), at(F.ceil(place))
        return low + (high - low) * F.any_value(place - F.floor(place))

    spread = F.sum(F.col("n") * F.pow(F.col("value") - F.col("mean"), 2))
    stats = ranked.groupBy("year", "column_name").agg(
        F.any_value("count").alias("count"), F.any_value("mean").alias("mean"),
        F.when(F.any_value("count") > 1, F.sqrt(spread / (F.any_value("count") - 1))).alias("std"),
        F.min("value").alias("min"), *(quantile(q).alias(name) for name, q in QUARTILES.items()), F.max("value").alias("max"))
    return years.join(stats, ["year", "column_name"], "left").select(
        "year", "column_name", "added", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min", *QUARTILES, "max")
