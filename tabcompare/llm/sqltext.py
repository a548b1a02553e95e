"""Column expressions on whole texts, all evaluated inside Spark's engine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Between words: space, tab, newline, vertical tab, form feed and carriage return.
SEPARATORS = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it many times in ``body``.

    The optimizer may copy an expression into every place that refers to it,
    and a lambda would then repeat it for every array element.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for null.

    Splitting at one plain character is several times faster than at a pattern,
    so the rarer separators become spaces first.
    """
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(spaced, " "), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")
