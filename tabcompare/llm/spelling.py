"""Grouping the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced character makes one the other.
A word's form is its most frequent near word, if that is much more frequent; following
the forms leads to the root, the spelling that the word most likely stands for.

Near words are found by composition of finite-state machines: the smallest acceptor of
the vocabulary, a transducer that makes one edit, and the acceptor again accept exactly
the near pairs. Of the composed machine only the states that can be reached are made.

No task needs the whole vocabulary. An edit leaves half of a word as it is, before or
behind the edit, so the composition falls into parts by the state in which the common
half leaves the acceptor: one for every first half of a word, and for every last half, in
an acceptor that reads backwards. A part holds the words with one half in common.

Defined results: a missing text has no words; rows repeated with one key count as often
as they occur; of equally frequent near words the first in code-point order counts; an
empty table gives no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcompare.workspace import work_path

#: Letters of the Latin scripts.
LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Acceptor:
    """The smallest deterministic acceptor of some words, which are numbered in sorted order.

    ``arcs[state]`` maps a character to the next state and to the number of words of
    ``state`` that come before that arc's; ``counts`` has the words that a state accepts,
    and ``final`` whether it accepts the empty one. States follow those they lead to.
    """

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.counts: list[int] = []
        self.final: list[bool] = []
        known: dict[tuple, int] = {}
        # The way of the last word: for each of its characters the finished arcs of the state before it.
        way: list[tuple[dict[str, int], bool]] = [({}, False)]
        last = ""

        def finish(depth: int) -> None:
            while len(way) > depth + 1:
                targets, final = way.pop()
                way[-1][0][last[len(way) - 1]] = self._state(known, targets, final)

        for word in words:
            shared = 0
            while shared < len(last) and shared < len(word) and last[shared] == word[shared]:
                shared += 1
            finish(shared)
            way += [({}, i == len(word) - 1) for i in range(shared, len(word))]
            if not word:
                way[0] = (way[0][0], True)
            last = word
        finish(0)
        self.start = self._state(known, *way[0])

    def _state(self, known: dict[tuple, int], targets: dict[str, int], final: bool) -> int:
        """A state with these arcs; words with equal ends share theirs."""
        name = (final, *targets.items())
        state = known.get(name)
        if state is None:
            state = known[name] = len(self.arcs)
            arcs, before = {}, int(final)
            for character, target in targets.items():
                arcs[character] = (target, before)
                before += self.counts[target]
            self.arcs.append(arcs)
            self.counts.append(before)
            self.final.append(final)
        return state

    def common(self, a: int, b: int) -> list[tuple[int, int]]:
        """Numbers that the words accepted in both states have in each."""
        found, waiting = [], [(a, b, 0, 0)]
        while waiting:
            a, b, i, j = waiting.pop()
            if a == b:
                found += [(i + k, j + k) for k in range(self.counts[a])]
                continue
            if self.final[a] and self.final[b]:
                found.append((i, j))
            arcs = self.arcs[b]
            for character, (target, before) in self.arcs[a].items():
                if character in arcs:
                    other, skipped = arcs[character]
                    waiting.append((target, other, i + before, j + skipped))
        return found

    def near_pairs(self) -> set[tuple[int, int]]:
        """Numbers of all words with one edit between them, each pair once, the smaller number first."""
        near: list[set[tuple[int, int]]] = []
        for state, arcs in enumerate(self.arcs):
            pairs, ways = set(), list(arcs.values())
            for k, (target, before) in enumerate(ways):
                # No edit yet, a replaced character, and one that the other word lacks.
                pairs.update([(before + i, before + j) for i, j in near[target]])
                for other, skipped in ways[:k]:
                    pairs.update([(skipped + j, before + i) for i, j in self.common(target, other)])
                for i, j in self.common(target, state):
                    pairs.add((before + i, j) if before + i < j else (j, before + i))
            near.append(pairs)
        return near[self.start]


def count_words(documents: DataFrame, text_col: str = "text", min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n`` of all runs of Latin letters that are long and frequent enough; only A-Z are lower-cased."""
    # A run with fewer letters can't match, as a match takes all of its letters.
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"([{LETTERS}]{{{min_chars},}})"))
    words = documents.select(F.explode(runs).alias("word")).select(F.translate("word", UPPER, LOWER).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _halves(word: Column) -> Column:
    """The parts of the composition that a word takes part in: the half it has in common, and the word from there on.

    Half of the shorter of two near words is common; the shorter one can be this one or have one letter less.
    """
    size = F.length(word)
    own, less = F.floor(size / 2).cast("int"), F.floor((size - 1) / 2).cast("int")

    def half(direction: str, text: Column, k: Column) -> Column:
        return F.struct(F.lit(direction).alias("direction"), F.substring(text, F.lit(1), k).alias("half"), F.substring(text, k + 1, size).alias("rest"))

    parts = [half(d, t, k) for k in (own, less) for d, t in (("forward", word), ("backward", F.reverse(word)))]
    return F.when(own == less, F.array(*parts[:2])).otherwise(F.array(*parts))


def near_words(words: DataFrame) -> DataFrame:
    """For every word with near words: how many in ``n_near``, and the most frequent one with its count in ``best``.

    ``words`` has distinct values in ``word``, and ``n``.
    """
    parts = words.select(F.explode(_halves(F.col("word"))).alias("p"), "n").select("p.*", "n")

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["word", "n_near", "form_n", "form"]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        part, rests, counts, rows = None, [], [], []
        for batch in chain(batches, [None]):
            # The end closes the last part.
            columns = [c.to_pylist() for c in batch.columns] if batch else [[None]] * 4
            for direction, half, rest, n in zip(*columns, strict=True):
                if (direction, half) != part:
                    if len(rests) > 1:
                        rows += _near_in_part(*part, rests, counts)
                    part, rests, counts = (direction, half), [], []
                rests.append(rest)
                counts.append(n)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
                rows = []

    found = (
        parts.repartition("direction", "half").sortWithinPartitions("direction", "half", "rest")
        .mapInArrow(compose, "word string, n_near long, form_n long, form string")
    )
    # The most frequent first, then the first in code-point order.
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best")).select(
        "word", "n_near", F.col("best.form").alias("best"), (-F.col("best.rank")).alias("best_n")
    )


def _near_in_part(direction: str, half: str, rests: list[str], counts: list[int]) -> list[tuple[str, int, int, str]]:
    """Word, near words, and count and text of the most frequent of them, for the words of one part."""
    k = len(half)
    near: dict[int, list[int]] = {}
    for a, b in Acceptor(rests).near_pairs():
        # Two of the longest words belong to a part with a longer half, and pairs with both
        # halves in common were found forward.
        if min(len(rests[a]), len(rests[b])) > k + 1 or direction == "backward" and rests[a][-k:] == rests[b][-k:]:
            continue
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    words = {i: (half + rests[i])[:: 1 if direction == "forward" else -1] for i in near}
    rows = []
    for i, others in near.items():
        rank, form = min((-counts[j], words[j]) for j in others)
        rows.append((words[i], len(others), -rank, form))
    return rows


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms, for a table of ``word`` and ``form`` without loops."""
    spark = forms.sparkSession
    path, ways, turn = work_path(spark, "roots"), forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")), 0
    while True:
        ways.write.parquet(f"{path}/{turn}")
        ways = spark.read.parquet(f"{path}/{turn}")
        if not ways.where("open").head(1):
            return ways.select("word", "root")
        # Every turn doubles the length of the chain that a word has followed.
        further = ways.select(F.col("word").alias("__word"), F.col("root").alias("__root"))
        ways = ways.join(further, F.col("root") == F.col("__word"), "left").select(
            "word", F.coalesce("__root", "root").alias("root"), F.col("__root").isNotNull().alias("open")
        )
        turn += 1


def spelling_variants(documents: DataFrame, text_col: str = "text", min_chars: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` of all words that are long and frequent enough.

    A near word is a form if it occurs at least ``ratio`` times as often.
    """
    spark = documents.sparkSession
    path = work_path(spark, "words")
    count_words(documents, text_col, min_chars, min_count).write.parquet(f"{path}/counts")
    words = spark.read.parquet(f"{path}/counts")
    is_form = F.col("best_n") >= ratio * F.col("n")
    words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best")).alias("form"), F.when(is_form, F.col("best_n")).alias("form_n"),
    ).write.parquet(f"{path}/forms")
    found = spark.read.parquet(f"{path}/forms")
    return found.join(follow(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")
    )
