"""Loading, validating and cleaning athlete entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import MEDALS, clean_medal
from podium.operators.impute import FillResult, fill_cascade, fill_errors
from podium.sources.tables import normalise_entries

#: Columns an entry must always have.
REQUIRED = ["athlete_id", "name", "sex", "team", "noc", "games", "year", "season", "city", "sport", "event"]

#: Imputation levels of the cleaning step: by (sex, sport), then by sex.
FILL_LEVELS = [("sex_sport", ["sex", "sport"]), ("sex", ["sex"])]
#: Weight is filled with group medians and height with group means.
FILL_STATS = {"weight": "median", "height": "mean"}


def rejection_reason(raw: DataFrame) -> Column:
    """The first failed validity check of a raw entry, or NULL when the entry is valid.

    Checks, in order: each required column present; sex is M or F; season is Summer or
    Winter; medal (with ``NA`` read as none) is empty, Gold, Silver or Bronze; games is the
    year, a space and the season; age, height and weight, when present, are positive.
    """
    checks: list[tuple[Column, str]] = [(F.col(c).isNull(), f"missing {c}") for c in REQUIRED]
    checks += [
        (~F.col("sex").isin("M", "F"), "bad sex"),
        (~F.col("season").isin("Summer", "Winter"), "bad season"),
        (clean_medal("medal").isNotNull() & ~clean_medal("medal").isin(MEDALS), "bad medal"),
        (F.col("games") != F.concat_ws(" ", F.col("year").cast("string"), F.col("season")), "bad games"),
    ]
    for c in ("age", "height", "weight"):
        v = F.col(c)
        checks.append((v.isNotNull() & ~F.isnan(v) & (v <= 0), f"bad {c}"))
    reason = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    return reason


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw entries into (valid rows, normalised) and (rejected rows, raw, with ``reason``)."""
    tagged = raw.withColumn("reason", rejection_reason(raw))
    valid = normalise_entries(tagged.where(F.col("reason").isNull()).drop("reason"))
    rejected = tagged.where(F.col("reason").isNotNull())
    return valid, rejected


def clean_entries(entries: DataFrame, fill_age: bool = True) -> FillResult:
    """Impute missing weight (median) and height (mean) by (sex, sport), then by sex, and,
    with ``fill_age``, missing age by the overall median.

    The second level's statistics include the values the first level filled. ``entries``
    must already be normalised (NaN and ``NA`` turned into NULL).
    """
    return fill_cascade(
        entries,
        FILL_STATS,
        FILL_LEVELS,
        overall={"age": "median"} if fill_age else None,
        overall_stage="age",
    )


def imputation_check(entries: DataFrame) -> DataFrame:
    """How far the cleaning's fill values miss known heights, weights and ages: by sport and sex, by sex, and overall."""
    levels = {name: keys for name, keys in FILL_LEVELS} | {"overall": []}
    return fill_errors(entries, {"height": "mean", "weight": "median", "age": "median"}, levels)
