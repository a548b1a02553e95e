"""Removing paragraphs and passages that repeat, closely or exactly, across a corpus.

Every line with enough words is a paragraph. Paragraphs become candidates by
MinHash bands tuned for recall (short bands, so that even a pair at the limit is
missed only once in 170,000), are confirmed by exact Jaccard similarity of their word
shingles, and are clustered by connected components. The first paragraph of each
cluster, by document and line, stays; the others are removed.

A passage copied into a longer line hardly makes the lines similar. Lines are
therefore also cut into passages of 25 words. They begin where the five words that
follow have the smallest hash of 25 neighbouring places, so a copy is cut like its
original wherever it stands: of any 49 words in a row that occur in two lines, a
passage is found, and passages leave no gap inside a copy. Up to 24 words at each
end of a copy can stay. An edited copy is found by its unchanged stretches.

Defined results: null and empty texts have no paragraphs and stay as they are;
lines with fewer words are never removed; rows repeated with one key count once;
rows without a key are compared with nothing and stay as they are; upper and
lower case A-Z and the kind of white space make no difference.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tabcompare.llm.near_duplicates import Banding, similar_groups
from tabcompare.llm.sqltext import word_count
from tabcompare.llm.textbytes import Hasher, shingles, text_slices, word_ranges
from tabcompare.workspace import checkpoint_root, stored

PARAGRAPHS = Banding(similarity=0.75, shingle_words=5, bands=22, rows=3, sketch_words=4)


#: Words of a passage, and neighbouring places of which one begins a passage.
PASSAGE_WORDS = 25
ANCHOR_WORDS = 5


def passage_starts(anchors: np.ndarray, offsets: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Places with the smallest anchor of any ``PASSAGE_WORDS`` neighbours of one text, or of a shorter text.

    ``whole`` has the hash of the passage that would begin at each place.
    """
    n = len(anchors)
    if not n:
        return np.zeros(0, np.int64)
    # The place in the lower half makes the minimum say where it is.
    least = (anchors >> np.uint64(32) << np.uint64(32)) | np.arange(n, dtype=np.uint64)
    filled = offsets[:-1][np.diff(offsets) > 0]
    found, width = [np.minimum.reduceat(least, filled)], 1
    if n >= PASSAGE_WORDS:
        while width * 2 <= PASSAGE_WORDS:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        last = n - PASSAGE_WORDS + 1
        least = np.minimum(least[:last], least[PASSAGE_WORDS - width :][:last])
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        found.append(least[text[:last] == text[PASSAGE_WORDS - 1 :]])
    starts = np.unique(np.concatenate(found) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # In periodic text every period begins an equal passage; some of them cover it.
    text = np.searchsorted(offsets, starts, side="right")
    new = np.concatenate(([True], (whole[starts[1:]] != whole[starts[:-1]]) | (text[1:] != text[:-1]) | (np.diff(starts) > PASSAGE_WORDS // 2)))
    step = (starts - starts[new][np.cumsum(new) - 1]) // (PASSAGE_WORDS // 2)
    return starts[new | np.concatenate(([True], step[1:] != step[:-1]))]


_PASSAGE = StructType(
    [StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("anchor", LongType()), StructField("hash", LongType())]
)


@F.arrow_udf(ArrayType(_PASSAGE))
def passages(lines: pa.Array) -> pa.Array:
    """The passages of every line: first character, that of the next word behind it, and hashes."""
    parts = []
    kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("anchor", pa.int64()), ("hash", pa.int64())])
    for _, _, data, offsets in text_slices(lines):
        begins, ends, words = word_ranges(data, offsets)
        hashes = Hasher(data, fold_case=True).ranges(begins, ends)
        whole, places = shingles(hashes, words, PASSAGE_WORDS)
        anchors, every = shingles(hashes, words, ANCHOR_WORDS)
        # Only places with a whole passage behind them count.
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(places))
        shift = np.arange(len(whole)) - places[text]
        full = np.diff(words)[text] >= PASSAGE_WORDS
        bounds = np.concatenate(([0], np.cumsum(full)))[places]
        text, word = text[full], (words[text] + shift)[full]
        anchors, whole = anchors[(every[:-1][text] + shift[full])], whole[full]
        chosen = passage_starts(anchors, bounds, whole)
        text, word = text[chosen], word[chosen]
        # Characters are counted by their first bytes.
        characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        behind = word + PASSAGE_WORDS
        end = np.where(behind < words[text + 1], np.append(begins, 0)[behind], offsets[text + 1])
        columns = [
            pa.array((characters[x] - characters[offsets[text]]).astype(np.int32)) for x in (begins[word], end)
        ] + [pa.array(x[chosen].view(np.int64)) for x in (anchors, whole)]
        lists = np.searchsorted(text, np.arange(len(offsets))).astype(np.int32)
        parts.append(pa.ListArray.from_arrays(pa.array(lists), pa.StructArray.from_arrays(columns, fields=list(kind))))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(kind))


def repeated_passages(lines: DataFrame) -> DataFrame:
    """``doc``, ``line``, ``start``, ``end`` and ``first_in`` of passages that an earlier place has.

    ``lines`` has columns ``doc``, ``line`` and ``text``.
    """
    placed = stored(
        lines.select("doc", "line", F.explode(passages("text")).alias("p")).select("doc", "line", "p.*"), "passages"
    )
    place = F.struct("doc", "line", "start")
    firsts = (
        placed.groupBy("hash", "anchor").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first < last").select("hash", "anchor", "first")
    )
    # A passage that overlaps the first one is no copy of it but periodic text.
    apart = (place > F.col("first")) & (
        (F.col("doc") != F.col("first.doc")) | (F.col("line") != F.col("first.line")) | (F.col("start") >= F.col("first.start") + F.col("end") - F.col("start"))
    )
    return placed.join(firsts, ["hash", "anchor"]).where(apart).select("doc", "line", "start", "end", F.col("first.doc").alias("first_in"))


def repeated_paragraphs(
    documents: DataFrame, key: str = "doc_id", text_col: str = "text", min_words: int = 20, banding: Banding = PARAGRAPHS
) -> DataFrame:
    """Per document: ``n_paragraphs``, and ``removed``: its repeated paragraphs and passages.

    Each has its ``line`` (from 0), the characters ``start`` to ``end`` of a passage (null for a
    whole line), and ``first_in``, the document that holds the first of them.
    """
    checkpoint_root(documents.sparkSession)
    lines = documents.where(F.col(key).isNotNull()).select(
        F.col(key).alias("doc"), F.posexplode(F.split(F.coalesce(text_col, F.lit("")), "\n")).alias("line", "text")
    )
    # Fewer characters than that cannot hold so many words.
    paragraphs = lines.where((F.length("text") >= 2 * min_words - 1) & (word_count(F.col("text")) >= min_words)).select(
        F.struct("doc", "line").alias("id"), "text"
    )
    groups = similar_groups(paragraphs, banding).select(
        "id.doc", "id.line", F.when(F.col("id") != F.col("component_id"), F.col("component_id.doc")).alias("first_in"), F.lit(True).alias("whole")
    )
    none = F.lit(None).cast("int")
    parts = groups.select("doc", "line", none.alias("start"), none.alias("end"), "first_in", "whole").unionByName(
        repeated_passages(paragraphs.select("id.doc", "id.line", "text")).distinct().withColumn("whole", F.lit(False))
    )
    by_document = parts.groupBy("doc").agg(
        F.count_if("whole").alias("n_paragraphs"),
        F.sort_array(F.collect_list(F.when(F.col("first_in").isNotNull(), F.struct("line", "start", "end", "first_in")))).alias("found"),
        F.collect_set(F.when(F.col("whole") & F.col("first_in").isNotNull(), F.col("line"))).alias("lines"),
    ).select(
        "doc", "n_paragraphs",
        # Passages of a line that goes as a whole say nothing new.
        F.filter("found", lambda x: x["start"].isNull() | ~F.array_contains("lines", x["line"])).alias("removed"),
    )
    return (
        documents.select(F.col(key).alias("doc")).join(by_document, "doc", "left")
        .select(
            F.col("doc").alias(key),
            F.coalesce("n_paragraphs", F.lit(0)).alias("n_paragraphs"),
            F.coalesce("removed", F.array().cast(by_document.schema["removed"].dataType)).alias("removed"),
        )
    )


@F.arrow_udf(StringType())
def _without(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """The texts without the given lines and passages."""
    out = []
    for text, parts in zip(texts.to_pylist(), removed.to_pylist(), strict=True):
        lines = text.split("\n") if text is not None else []
        passages_of, gone = {}, set()
        for part in parts:
            if part["start"] is None:
                gone.add(part["line"])
            else:
                passages_of.setdefault(part["line"], []).append((part["start"], part["end"]))
        for number, spans in passages_of.items():
            line, kept, at = lines[number], [], 0
            for start, end in sorted(spans):
                kept.append(line[at:start])
                at = max(at, end)
            lines[number] = "".join([*kept, line[at:]])
        out.append(None if text is None else "\n".join(line for i, line in enumerate(lines) if i not in gone))
    return pa.array(out, pa.string())


def drop_repeated_paragraphs(documents: DataFrame, key: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without the lines and passages that repeat an earlier one."""
    found = repeated_paragraphs(documents, key, text_col, **options).where(F.size("removed") > 0)
    gone = found.select(key, F.col("removed").alias("__gone"))
    return documents.join(gone, key, "left").withColumn(
        text_col, F.when(F.col("__gone").isNull(), F.col(text_col)).otherwise(_without(text_col, F.coalesce("__gone", F.array().cast(gone.schema["__gone"].dataType))))
    ).drop("__gone")
