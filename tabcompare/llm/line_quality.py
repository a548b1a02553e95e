"""Line-first cleaning: judge every line, drop the bad ones, then judge what is left.

Each line with a word is tested for punctuation noise, navigation, shouting,
boilerplate and being a repeat of an earlier line. Failing lines go. A document
that loses too much of its text that way is rejected as a whole, and so are
documents that fail two base rules: too few words, or too many words in
five-word windows that occur more than once in the text.

Everything is a column expression of one row, so nothing is shuffled and a
document of any length is handled where it lies.

Defined results: a null or empty text has no words and is rejected; other
columns, whatever their names, pass through unless they are named like an
output column, which then replaces them; repeated rows are judged alike; an empty
table stays empty.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcompare.llm.sqltext import let, words

SYMBOLS = r"[#*$%&|<>]"

#: Phrases that mark a short line as a notice or page furniture, in any case.
BOILERPLATE = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "this work is licensed",
    "terms of use",
    "privacy policy",
    "cookie policy",
    "enable javascript",
    "sign up for our newsletter",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line and document rules."""

    #: Share of a line's characters that may be symbols; menus and tables of links exceed it.
    max_symbol_share: float = 0.08
    #: Lines in capitals only fail from this many characters on; shorter ones may be headings.
    min_shouted_chars: int = 40
    boilerplate: tuple[str, ...] = BOILERPLATE
    #: Notices are short; a long paragraph may speak of them.
    max_boilerplate_chars: int = 200
    #: Share of the characters of all lines that a document may lose.
    max_lost_share: float = 0.5
    min_words: int = 10
    #: Percentage of words that may lie in repeated windows.
    max_repeat_percent: int = 20
    window: int = 5


def count_chars(text: Column, char_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, char_class, ""))


def window_hashes(tokens: Column, width: int) -> Column:
    """Hash of every run of ``width`` words; none if there are fewer words."""

    def hashes(t: Column) -> Column:
        every = F.transform(t, lambda w, i: F.xxhash64(w, *[F.get(t, i + k) for k in range(1, width)]))
        return F.slice(every, F.lit(1), F.greatest(F.size(t) - (width - 1), F.lit(0)))

    return let(tokens, hashes)


def repeated_words(windows: Column, width: int) -> Column:
    """Number of words covered by windows that occur at least twice, from their hashes."""

    def covered() -> Column:
        # Equal windows are neighbours once sorted; their positions cover the words.
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            ranked,
            lambda r: F.filter(
                F.transform(
                    r,
                    lambda e, k: F.when(
                        (F.get(r, k - 1)["h"] == e["h"]) | (F.get(r, k + 1)["h"] == e["h"]), e["i"]
                    ),
                ),
                lambda i: i.isNotNull(),
            ),
        )
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(
            F.sort_array(repeated),
            start,
            lambda a, i: F.struct(
                (i + width).alias("end"), (a["n"] + i + width - F.greatest(a["end"], i)).alias("n")
            ),
            lambda a: a["n"],
        )

    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(covered())


def good_line(line: Column, rules: LineRules) -> Column:
    """Whether a line passes the punctuation, navigation, shouting and boilerplate rules."""
    noisy = count_chars(line, SYMBOLS) > F.length(line) * rules.max_symbol_share
    shouted = (
        (F.length(line) >= rules.min_shouted_chars)
        & ~F.rlike(line, F.lit(r"\p{Ll}"))
        & F.rlike(line, F.lit(r"\p{Lu}"))
    )
    phrases = "|".join(re.escape(phrase) for phrase in rules.boilerplate)
    boilerplate = (
        (F.length(line) <= rules.max_boilerplate_chars) & F.rlike(line, F.lit(f"(?i){phrases}"))
        if phrases
        else F.lit(False)
    )
    return ~(noisy | shouted | boilerplate)


def clean_lines(df: DataFrame, text_col: str = "text", rules: LineRules | None = None) -> DataFrame:
    """Add the measurements, the verdict and the cleaned text of every row.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (long), ``base_failed``, ``kept`` (boolean) and
    ``clean_text``: the text itself if no line failed, else the lines that passed.
    """
    rules = rules or LineRules()
    text = F.coalesce(F.col(text_col), F.lit(""))
    # One projection for each array that later ones use more than once.
    split = df.withColumns(
        {
            "__words": words(text),
            "__lines": F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]"))),
        }
    )
    windows = split.withColumns(
        {"__windows": window_hashes(F.col("__words"), rules.window), "__first": F.array_distinct("__lines")}
    )
    judged = windows.withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.length(F.array_join("__words", "")).cast("long"),
            "n_symbols": count_chars(text, SYMBOLS).cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size("__first")).cast("long"),
            "n_repeat_words": repeated_words(F.col("__windows"), rules.window).cast("long"),
            "__good": F.filter("__first", lambda x: good_line(x, rules)),
        }
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    rest = F.length(F.array_join("__good", ""))
    whole = F.length(F.array_join("__lines", ""))
    return judged.withColumns(
        {
            "clean_text": F.when(F.size("__good") == F.size("__lines"), text).otherwise(F.array_join("__good", "\n")),
            "base_failed": base_failed,
            "kept": ~base_failed & (rest >= (1 - rules.max_lost_share) * whole),
        }
    ).drop("__words", "__lines", "__windows", "__first", "__good")


def keep_clean(df: DataFrame, text_col: str = "text", rules: LineRules | None = None) -> DataFrame:
    """The documents that pass, in their own columns, without their failing lines."""
    # The row in one column: none of its names can clash with a measurement.
    nested = df.select(F.struct(*[F.col(c) for c in df.columns]).alias("row"), F.col(text_col).alias("text"))
    row = F.struct(*[(F.col("clean_text") if c == text_col else F.col("row")[c]).alias(c) for c in df.columns])
    # A filter on the verdict would be moved below the measurements and repeat them.
    return clean_lines(nested, "text", rules).select(F.inline(F.when(F.col("kept"), F.array(row))))
