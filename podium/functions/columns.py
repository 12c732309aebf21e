"""Scalar column expressions.

Everything here returns a :class:`pyspark.sql.Column` made of built-in functions, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The three medal values; anything else (null, the text ``NA``) means "no medal".
MEDALS = ["Gold", "Silver", "Bronze"]

#: A word is a maximal run of letters, digits and underscores; a run right after ``#`` keeps
#: the ``#`` (hashtags are words of their own).
WORD_PATTERN = r"#?[\p{L}\p{N}_]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when a double is null or NaN (both mean "missing" in the source data)."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def clean_measure(c: str | Column) -> Column:
    """A double with NaN turned into SQL NULL, so that ``NaN > 200`` can never be true."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def clean_medal(c: str | Column = "medal") -> Column:
    """The medal text with the literal ``NA`` marker turned into NULL."""
    c = _col(c)
    return F.when(c != F.lit("NA"), c)


def is_medal(c: str | Column = "medal") -> Column:
    """True only for Gold, Silver or Bronze; null and ``NA`` give false, never null."""
    return F.coalesce(_col(c).isin(MEDALS), F.lit(False))


def bmi(weight: str | Column = "weight", height: str | Column = "height", standard: bool = False) -> Column:
    """Body-mass index from kg and cm.

    The default keeps the source's scale, ``weight / (height^2 / 100)``, which is the standard
    index divided by 100; ``standard=True`` gives ``weight / (height / 100)^2``. Null when
    either input is null; a zero height gives null instead of an error.
    """
    w, h = _col(weight), _col(height)
    scale = F.lit(10000.0) if standard else F.lit(100.0)
    return F.try_divide(w, h * h / scale)


#: Microseconds in a day.
DAY_MICROS = 86_400_000_000


def run_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone.

    Taken from the instant's epoch microseconds, so no time-zone rule is involved.
    """
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / DAY_MICROS).cast("int"))


def utc_instant(moment: dt.date | dt.datetime) -> Column:
    """A timestamp literal for ``moment`` in UTC (a date means its midnight; a naive datetime
    is read as UTC). Built from epoch microseconds, so the session time zone plays no part;
    it folds to a constant, so comparisons with it still reach the parquet scan."""
    if not isinstance(moment, dt.datetime):
        moment = dt.datetime.combine(moment, dt.time())
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    delta = moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def words(text: str | Column) -> Column:
    """Lower-cased words of a text, as an array (see :data:`WORD_PATTERN`)."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_PATTERN), 0)
