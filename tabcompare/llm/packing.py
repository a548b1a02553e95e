"""Packing token sequences into as few training sequences of fixed length as can be.

Bins are filled one after another by minimum bin slack: the longest piece left opens
a bin, and a subset-sum search over the lengths that are left, with one bit for every
reachable sum, finds the combination that fills the bin most. It is taken out, and
the next bin follows.

Only lengths matter for that, so the search works on the count of every length, a
table as long as the capacity however large the corpus is. While the counts last, the
next bin has the same filling; all those bins are taken at once. Each piece then looks
up its place by its number among the pieces of its length.

Defined results: a null or empty text is one end token; texts without a key and rows
repeated with one key are packed like any others; an empty table gives no pieces.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabcompare.llm.byte_bpe import vocabulary_bytes
from tabcompare.llm.pieces import PieceMemory
from tabcompare.llm.textbytes import limit_batches
from tabcompare.workspace import work_path


@lru_cache(maxsize=2)
def _memory(tokenizer: bytes) -> PieceMemory:
    return PieceMemory(Tokenizer.from_str(tokenizer.decode()).model)


def token_pieces(
    documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The token ids of every text with an end token, cut where they exceed ``capacity``.

    ``tokenizer`` is the path of a byte-level BPE model in the tokenizers library's JSON
    format. All pieces of a long text but the first are full. Returns ``key``, ``piece``
    (from 0), ``start`` (tokens before it), ``length`` and ``ids``, packed as unsigned
    32-bit little-endian numbers.
    """
    spark = documents.sparkSession
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(vocabulary_bytes(spark, tokenizer))
    kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    @F.arrow_udf("array<struct<piece:int,start:bigint,length:bigint,ids:binary>>")
    def cut(texts: pa.Array) -> pa.Array:
        pieces, counts = [], [0]
        for ids, bounds in _memory(shared.value).encode_texts(texts):
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own = np.append(ids[a:b], end_id).astype("<u4")
                first = len(own) % capacity or capacity
                starts = [0, *range(first, len(own), capacity)]
                ends = [*starts[1:], len(own)]
                pieces += [(i, s, e - s, own[s:e].tobytes()) for i, (s, e) in enumerate(zip(starts, ends, strict=True))]
                counts.append(len(pieces))
        columns = zip(*pieces, strict=True) if pieces else [()] * 4
        rows = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind, strict=True)], fields=list(kind))
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), rows)

    return documents.select(F.col(key), F.explode(cut(F.col(text_col))).alias("p")).select(key, "p.*")


def fullest_combination(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of which lengths fill ``room`` most; longer ones first where several do."""
    reachable, steps, mask = 1, [], (2 << room) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, several = min(counts[length], room // length), 1
        # Any number of copies is a sum of these groups.
        while left and not reachable >> room:
            group = min(several, left)
            steps.append((length, group, reachable))
            reachable |= reachable << group * length & mask
            left, several = left - group, 2 * several
        if reachable >> room:
            break
    total, chosen = reachable.bit_length() - 1, {}
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            total -= group * length
            chosen[length] = chosen.get(length, 0) + group
    return chosen


def fill_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Fillings that together use up all pieces, each with its number of equal bins."""
    counts, bins = dict(counts), []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        filling = fullest_combination({n: c for n, c in counts.items() if c}, capacity - longest)
        counts[longest] += 1
        filling[longest] = filling.get(longest, 0) + 1
        times = min(counts[n] // copies for n, copies in filling.items())
        bins.append((times, filling))
        for n, copies in filling.items():
            counts[n] -= times * copies
            if not counts[n]:
                del counts[n]
    return bins


def _places(bins: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """By length and number among its pieces: first bin, pieces of that length in a bin, and their offset."""
    used, rows, first_bin = {}, [], 0
    for times, filling in bins:
        offset = 0
        for length, copies in sorted(filling.items(), reverse=True):
            start = used.get(length, 0)
            rows.append((length, start, first_bin, copies, offset))
            used[length] = start + times * copies
            offset += length * copies
        first_bin += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 2048, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    The pieces are written to shared storage with all their columns. Pieces keep their
    place if executors are lost, but another run may deal them otherwise.
    """
    spark = pieces.sparkSession
    path = work_path(spark, "packed")
    pieces.withColumns({"__part": F.spark_partition_id(), "__row": F.monotonically_increasing_id()}).write.parquet(path)
    stored = spark.read.parquet(path).withColumn("__length", F.col(length_col).cast("long"))
    counted = stored.groupBy("__part", "__length").agg(F.count("*").alias("__count"))
    # At most ``capacity`` rows.
    counts = {n: c for n, c in counted.groupBy("__length").agg(F.sum("__count")).collect()}
    shared = spark.sparkContext.broadcast(_places(fill_bins(counts, capacity)))

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = lengths.to_numpy(), numbers.to_numpy()
        table = shared.value
        # Both in one number: there are far fewer than 2**44 pieces of a length.
        at = np.searchsorted(table[:, 0] << 44 | table[:, 1], length << 44 | number, side="right") - 1
        _, start, first_bin, copies, offset = table[at].T
        bins, copy = np.divmod(number - start, np.maximum(copies, 1))
        return pa.StructArray.from_arrays([pa.array(first_bin + bins), pa.array(offset + copy * length)], names=["sequence_id", "offset"])

    before = F.sum("__count").over(Window.partitionBy("__length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    earlier = counted.select("__part", "__length", F.coalesce(before, F.lit(0)).alias("__before"))
    here = F.row_number().over(Window.partitionBy("__part", "__length").orderBy("__row"))
    return (
        stored.withColumn("__here", here).join(earlier, ["__part", "__length"])
        .withColumn("__place", place("__length", F.col("__before") + F.col("__here") - 1))
        .select(*pieces.columns, "__place.*")
    )


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, **options) -> DataFrame:
    """The token pieces of all documents with their places in sequences of at most ``capacity`` tokens."""
    return pack(token_pieces(documents, tokenizer, capacity, **options), capacity)
