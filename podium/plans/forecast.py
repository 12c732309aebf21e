"""Forecast which entries win a medal, from what was known before their Games.

An entry is described by the record of its athlete, of its committee, and of its committee in its sport, each up
to the year before, and by the number of entries in its event. A logistic regression learns from the entries before
:data:`FIRST_YEAR` how these combine. Medals of a year never enter the forecasts of that year or an earlier one.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.columns import is_medal
from podium.operators.lookup import attach, materialize

#: Entries from this year on get a forecast; the model learns from those before.
FIRST_YEAR = 2000
#: A record starts as if it already had this many entries with this share of medals.
PRIOR_ENTRIES, PRIOR_SHARE = 4.0, 0.15

#: What has a record, and the columns that identify it.
RECORDS = {"athlete": ["athlete_id"], "committee": ["noc"], "committee_sport": ["noc", "sport"]}


def _log_odds(wins: Column, entries: Column) -> Column:
    share = (F.coalesce(wins, F.lit(0)) + PRIOR_ENTRIES * PRIOR_SHARE) / (F.coalesce(entries, F.lit(0)) + PRIOR_ENTRIES)
    return F.log(share / (1 - share))


def _earlier_record(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """For each of ``keys`` and year with entries, the log odds of a medal and the log of the entries, in the years before."""
    yearly = rows.groupBy(*keys, "year").agg(F.sum(F.col("won").cast("long")).alias("wins"), F.count(F.lit(1)).alias("entries"))
    before = Window.partitionBy(*keys).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    wins, entries = F.sum("wins").over(before), F.sum("entries").over(before)
    return yearly.select(*keys, "year", _log_odds(wins, entries).alias(name), F.log1p(F.coalesce(entries, F.lit(0))).alias(f"{name}_entries"))


def describe_entries(entries: DataFrame) -> DataFrame:
    """One row for each athlete, Games and event: won, later (from :data:`FIRST_YEAR` on) and what a forecast may use."""
    later = (F.col("year") >= FIRST_YEAR).alias("later")
    rows = entries.groupBy("athlete_id", "games", "event", later).agg(
        F.min("year").alias("year"), F.min("noc").alias("noc"), F.min("sport").alias("sport"), F.max(is_medal("medal")).alias("won"))
    rows = materialize(rows, "entries")
    field = rows.groupBy("games", "event").agg(F.log(F.count(F.lit(1))).alias("field"))
    described = attach(rows, field, ["games", "event"])
    for name, keys in RECORDS.items():
        described = attach(described, _earlier_record(rows, keys, name), [*keys, "year"])
    return described


def forecast_medals(entries: DataFrame) -> DataFrame:
    """``athlete_id, games, event, won, probability`` for every entry since :data:`FIRST_YEAR`.

    Without earlier entries to learn from, every probability is :data:`PRIOR_SHARE`.
    """
    features = ["field", *(f"{name}{part}" for name in RECORDS for part in ("", "_entries"))]
    described = materialize(describe_entries(entries).fillna(0.0, features), "entries")
    known, wanted = described.where("not later"), described.where("later")
    columns = ["athlete_id", "games", "event", "won"]
    if known.isEmpty():
        return wanted.select(*columns, F.lit(PRIOR_SHARE).alias("probability"))
    assemble = VectorAssembler(inputCols=features, outputCol="features").transform
    model = LogisticRegression(labelCol="label", maxIter=25, regParam=1e-4).fit(assemble(known).select("features", F.col("won").cast("double").alias("label")))
    return model.transform(assemble(wanted)).select(*columns, vector_to_array("probability")[1].alias("probability"))
