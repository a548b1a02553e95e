"""Scores as numbers and as the short text of a result table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column, denominator: Column) -> Column:
    """100 × numerator / denominator, multiplying first; null when the denominator is 0."""
    return F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double"))


def format_score(score: Column, missing: str = "N/A") -> Column:
    """First five characters of a score's text (truncated, not rounded), or ``missing``."""
    return F.coalesce(F.substring(score.cast("string"), 1, 5), F.lit(missing))
