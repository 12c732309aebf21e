"""Column expressions shared by operators and plans (all built-in, JVM-side functions)."""

from podium.functions.columns import (
    MEDALS,
    bmi,
    clean_measure,
    clean_medal,
    is_medal,
    is_missing,
    run_date,
    utc_instant,
    words,
)

__all__ = [
    "MEDALS",
    "bmi",
    "clean_measure",
    "clean_medal",
    "is_medal",
    "is_missing",
    "run_date",
    "utc_instant",
    "words",
]
