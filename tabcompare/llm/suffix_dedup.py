"""Removing 50-byte strings that already occur in an earlier document.

Suffixes are sorted across the cluster by a merge sort that makes use of common
prefixes: every task sorts the suffixes of its texts into a run, sends each range
of it front-coded (only what differs from the string before), and the receiving
task combines the runs with a loser tree. The tree keeps how much each waiting
string shares with the last one put out and compares only what lies behind that.
Equal strings meet, the earliest document first.

Sorting all suffixes would move a text dozens of times over, so two facts narrow
them down without losing a match:

* Every 50-byte string has an anchor, the smallest hash of the 24-byte strings
  in it. Equal strings have equal anchors, so only suffixes whose anchor occurs
  in more than one document are sorted.
* Neighbouring strings mostly share their anchor. They are sorted as one longer
  string, a segment. A segment that an earlier document has as a whole is settled.
  Only the first holders of different segments with one anchor are then compared
  string by string, in a second sort, at every place where they have the segment.

Defined results: null and texts of under 50 bytes lose nothing; overlapping
strings count; all strings are judged on the input; rows repeated with one key
count as one document and must have one text; rows without a key lose nothing; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabcompare.llm.textbytes import Hasher, limit_batches, mix, text_slices
from tabcompare.workspace import checkpoint_root, stored

STRING_BYTES = 50
ANCHOR_BYTES = 24
#: Strings that can share one anchor, and the bytes of the longest segment.
SHARING = STRING_BYTES - ANCHOR_BYTES + 1
SEGMENT_BYTES = STRING_BYTES + SHARING - 1
#: Sorted strings end in their length, so that none is the start of another.
WIDTH = SEGMENT_BYTES + 1
#: Strings of one sorted run, and sampled strings that set the ranges.
RUN_STRINGS = 400_000
SAMPLED = 5000

#: Anchors that a worker holds before it sends them, and bytes of text for each range of hashes or strings.
HELD_ANCHORS = 400_000
RANGE_BYTES = 1 << 24
#: Bytes of text for each group of documents that is cut into segments: about one sorted run.
GROUP_BYTES = RANGE_BYTES // 3
#: Bits of an anchor. Two that are equal by chance only cost a comparison.
ANCHOR_BITS = 40
#: Bits that tell the anchors of one group of documents apart. Again, equal ones only cost a comparison.
PLACED_BITS = 28
#: Stands for a document where several have an anchor; no id is that small.
SEVERAL = np.iinfo(np.int64).min

_ITEM = [("anchor", np.uint64), ("doc", np.int64), ("at", np.int32)]


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first byte, length and anchor of every segment of a slice."""
    n = len(data) - STRING_BYTES + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    least, width = Hasher(data).windows(ANCHOR_BYTES), 1
    while width * 2 <= SHARING:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[:n], least[SHARING - width : SHARING - width + n])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.flatnonzero(np.arange(n) + STRING_BYTES <= offsets[text + 1])
    if not len(inside):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    key, of = least[inside], text[inside]
    new = np.concatenate(([True], (key[1:] != key[:-1]) | (of[1:] != of[:-1])))
    starts = np.flatnonzero(new)
    # In periodic text an anchor can last; its segments are cut to the longest.
    new |= (np.arange(len(inside)) - np.repeat(starts, np.diff(np.append(starts, len(inside))))) % SHARING == 0
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(inside))) + STRING_BYTES - 1
    # The smallest of many hashes is mostly near 0; mixed again, anchors fill all ranges evenly.
    return of[starts], inside[starts], lengths, mix(key[starts]) >> np.uint64(64 - ANCHOR_BITS)


def by_place(numbers: np.ndarray) -> bytes:
    """The bytes of all numbers, those of one place side by side: the high ones are nearly all alike and compress well."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def from_places(data: bytes, kind: type, n: int, begin: int = 0) -> np.ndarray:
    """The ``n`` numbers that ``by_place`` has put at ``begin``."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8, n * size, begin).reshape(size, n).T).view(kind).ravel()


def pack_sorted(keys: np.ndarray, docs: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted anchors as compressed steps, and their documents."""
    return tuple(zstandard.compress(by_place(x), 1) for x in (np.diff(keys, prepend=np.uint64(0)), docs))


def unpack_sorted(steps: bytes, docs: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The anchors and documents that ``pack_sorted`` has packed."""
    a, b = (zstandard.decompress(x) for x in (steps, docs))
    return np.cumsum(from_places(a, np.uint64, len(a) // 8), dtype=np.uint64), from_places(b, np.int64, len(b) // 8)


def group_of(docs, groups: int):
    """The group of each document (an array, or a column without negative numbers), evenly for ids with any step."""
    prime = 2**31 - 1
    return docs % prime * 48271 % prime % groups


def placed_anchors(anchors: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Short hashes of anchors together with the document they are in."""
    return (mix(anchors ^ mix(docs.astype(np.int64).view(np.uint64))) >> np.uint64(64 - PLACED_BITS)).astype(np.uint32)


def pack_placed(anchors: np.ndarray, docs: np.ndarray, groups: int) -> list[tuple[int, bytes]]:
    """Each group of documents with its placed anchors, as compressed steps."""
    return [
        (group, zstandard.compress(by_place(np.diff(np.unique(placed), prepend=np.uint32(0))), 1))
        for group, placed in _grouped(group_of(docs, groups), placed_anchors(anchors, docs))
    ]


def unpack_placed(steps: bytes) -> np.ndarray:
    data = zstandard.decompress(steps)
    return np.cumsum(from_places(data, np.uint32, len(data) // 4), dtype=np.uint32)


def _grouped(docs: np.ndarray, *values: np.ndarray) -> Iterator[tuple]:
    """Each document (or other number) with its part of every array."""
    order = np.argsort(docs, kind="stable")
    docs, values = docs[order], [v[order] for v in values]
    cuts = np.flatnonzero(np.concatenate(([True], docs[1:] != docs[:-1], [True]))) if len(docs) else []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield int(docs[a]), *(v[a:b] for v in values)


def _repeated_anchors(documents: DataFrame, parts: int, groups: int) -> DataFrame:
    """``group`` and ``anchors``: packs of those anchors of its documents that other documents have too.

    A pack serves a whole group of documents, so their number doesn't grow with the documents times the ranges.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Anchors by hash range; those found in two documents here are settled here."""
        schema = pa.schema([("part", pa.int32()), ("group", pa.int32()), ("hashes", pa.binary()), ("docs", pa.binary())])
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            keys, docs = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            order = np.lexsort((docs, keys))
            keys, docs = keys[order], docs[order]
            new = np.concatenate(([True], keys[1:] != keys[:-1]))
            first = np.flatnonzero(new)
            several = docs[np.append(first[1:], len(keys)) - 1] != docs[first]
            here = several[np.cumsum(new) - 1]
            rows = [(group % parts, group, pack, None) for group, pack in pack_placed(keys[here], docs[here], groups)]
            keys, asking = keys[first], np.where(several, SEVERAL, docs[first])
            part = (keys >> np.uint64(ANCHOR_BITS - 32)).astype(np.int64) * parts >> 32
            bounds = np.searchsorted(part, np.arange(parts + 1))
            rows += [
                (p, None, *pack_sorted(keys[a:b], asking[a:b]))
                for p, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if a < b
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, _, data, offsets in text_slices(batch.column(1)):
                text, _, _, key = segments(data, offsets)
                if len(text):
                    held.append((key, ids[first + text]))
            if sum(len(k) for k, _ in held) > HELD_ANCHORS:
                yield from flush()
        if held:
            yield from flush()

    def meet(table: pa.Table) -> pa.Table:
        settled = table.filter(pc.is_valid(table["group"])).select(["group", "hashes"]).rename_columns(["group", "anchors"])
        table = table.filter(pc.is_null(table["group"]))
        if not len(table):
            return settled
        packed = [unpack_sorted(h.as_py(), d.as_py()) for h, d in zip(table["hashes"], table["docs"], strict=True)]
        keys, docs = (np.concatenate(x) for x in zip(*packed, strict=True))
        order = np.argsort(keys, kind="stable")
        keys, docs = keys[order], docs[order]
        same = keys[1:] == keys[:-1]
        # One document may have been split over two runs: it doesn't count twice.
        new = np.concatenate(([True], ~same))
        first, group = np.flatnonzero(new), np.cumsum(new) - 1
        low, high = np.minimum.reduceat(docs, first), np.maximum.reduceat(docs, first)
        shared = ((low < high) | (low == SEVERAL) & (np.bincount(group) > 1))[group] & (docs != SEVERAL)
        rows = pack_placed(keys[shared], docs[shared], groups)
        answers = pa.table({"group": pa.array([r[0] for r in rows], pa.int32()), "anchors": pa.array([r[1] for r in rows], pa.binary())})
        return pa.concat_tables([settled, answers])

    # What a task has settled travels with the rest, so that the texts are read once.
    dealt = documents.mapInArrow(deal, "part int, group int, hashes binary, docs binary")
    return dealt.groupBy("part").applyInArrow(meet, "group int, anchors binary")


# ---- Sorted runs -------------------------------------------------------------


def front_code(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared prefix of every row with the row before, and the bytes behind it."""
    shared = np.zeros(len(strings), np.uint8)
    if len(strings) > 1:
        shared[1:] = (strings[1:] != strings[:-1]).argmax(axis=1)
    return shared, strings[np.arange(strings.shape[1]) >= shared[:, None]]


def front_decode(shared: np.ndarray, rest: np.ndarray, width: int = WIDTH) -> np.ndarray:
    strings = np.zeros((len(shared), width), np.uint8)
    own = np.arange(width) >= shared[:, None]
    strings[own] = rest
    rows = np.arange(len(shared))
    for column in range(width):
        strings[:, column] = strings[np.maximum.accumulate(np.where(own[:, column], rows, 0)), column]
    return strings


def merge_runs(runs: list[tuple[list[int], list[int], list[int]]], width: int = WIDTH) -> Iterator[tuple[int, int, int, bool]]:
    """Merge sorted runs of (strings as numbers, shared prefixes, documents) with a loser tree.

    Yields run, position in it, document and whether the string equals the one before;
    equal strings come in order of their documents.
    """
    runs_n = len(runs)
    size = 1 << max(runs_n - 1, 0).bit_length()
    over = 1 << (8 * width)
    heads = [run[0][0] if run[0] else over for run in runs] + [over] * (size - runs_n)
    docs = [run[2][0] if run[2] else 0 for run in runs] + [0] * (size - runs_n)
    at = [0] * size
    losers, shares = [0] * size, [0] * size

    def common(a: int, b: int) -> int:
        return width - ((a ^ b).bit_length() + 7 >> 3) if a != over and b != over else 0

    def play(node: int) -> int:
        if node >= size:
            return node - size
        a, b = play(2 * node), play(2 * node + 1)
        if (heads[b], docs[b]) < (heads[a], docs[a]):
            a, b = b, a
        losers[node], shares[node] = b, common(heads[a], heads[b])
        return a

    winner, share = play(1), 0
    while heads[winner] != over:
        yield winner, at[winner], docs[winner], share == width
        run = winner
        at[run] += 1
        strings, shared, own_docs = runs[run]
        if at[run] < len(strings):
            heads[run], docs[run], share = strings[at[run]], own_docs[at[run]], shared[at[run]]
        else:
            heads[run], share = over, -1
        node = (run + size) >> 1
        while node:
            other, other_share = losers[node], shares[node]
            if heads[other] == over:
                pass
            elif other_share > share:
                # The other shares more with the last string, so it comes first.
                losers[node], shares[node] = winner, share
                winner, share = other, other_share
            elif other_share == share:
                a, b = heads[winner], heads[other]
                shares[node] = common(a, b)
                if b < a or b == a and docs[other] < docs[winner]:
                    losers[node], winner = winner, other
            node >>= 1


def _send_runs(strings: list[np.ndarray], items: list[np.ndarray], bounds: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
    """Sort one run, settle what repeats inside it, and cut the rest into front-coded ranges."""
    text, item = np.concatenate(strings), np.concatenate(items)
    order = np.argsort(item["doc"], kind="stable")
    order = order[np.argsort(text[order].view(f"S{WIDTH}").ravel(), kind="stable")]
    text, item = text[order], item[order]
    new = np.concatenate(([True], (text[1:] != text[:-1]).any(axis=1)))
    first_doc = item["doc"][np.flatnonzero(new)][np.cumsum(new) - 1]
    settled = item["doc"] > first_doc
    rows = [
        (doc % (len(bounds) + 1), doc, a.astype(np.int32).tobytes(), n.astype(np.int32).tobytes())
        for doc, a, n in _grouped(item["doc"][settled], item["at"][settled], text[settled, -1])
    ]
    text, item = text[~settled], item[~settled]
    part = np.searchsorted(bounds, np.ascontiguousarray(text[:, :8]).view(">u8").ravel().astype(np.uint64), side="right")
    cuts = np.searchsorted(part, np.arange(len(bounds) + 2))
    for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if a < b:
            shared, rest = front_code(text[a:b])
            # Sorted text and numbers of one kind side by side compress well.
            columns = b"".join(by_place(item[name][a:b]) for name, _ in _ITEM)
            rows.append((p, None, zstandard.compress(shared.tobytes() + rest.tobytes(), 1), zstandard.compress(columns, 1)))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


_SENT = pa.schema([("part", pa.int32()), ("doc", pa.int64()), ("x", pa.binary()), ("y", pa.binary())])
_SENT_SQL = "part int, doc long, x binary, y binary"


def _runs(slices, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    strings, items, held = [], [], 0
    for text, item in slices:
        if len(item):
            strings.append(text)
            items.append(item)
            held += len(item)
        if held > RUN_STRINGS:
            yield _send_runs(strings, items, bounds, _SENT)
            strings, items, held = [], [], 0
    if held:
        yield _send_runs(strings, items, bounds, _SENT)


def _padded(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows of ``WIDTH`` bytes: the string, zeros, and its length."""
    columns = np.arange(WIDTH)
    at = np.minimum(starts[:, None] + columns, max(len(data) - 1, 0))
    out = np.where(columns < lengths[:, None], data[at], 0).astype(np.uint8)
    out[:, -1] = lengths
    return out


def _merge(table: pa.Table, keep_first: bool) -> pa.Table:
    """Spans that an earlier document has; with ``keep_first`` also every place where a string's first holder has it."""
    settled = table.filter(pc.is_valid(table["doc"]))
    table = table.filter(pc.is_null(table["doc"]))
    runs, items, texts = [], [], []
    for x, y in zip(table["x"], table["y"], strict=True):
        columns = zstandard.decompress(y.as_py())
        item, begin = np.zeros(len(columns) // 20, _ITEM), 0
        for name, kind in _ITEM:
            item[name] = from_places(columns, kind, len(item), begin)
            begin += item[name].nbytes
        coded = np.frombuffer(zstandard.decompress(x.as_py()), np.uint8)
        shared = coded[: len(item)]
        text = front_decode(shared, coded[len(item) :])
        data = text.tobytes()
        numbers = [int.from_bytes(data[i : i + WIDTH], "big") for i in range(0, len(data), WIDTH)]
        # Strings of one document can repeat in a run: they share all their bytes.
        same = np.concatenate(([False], (text[1:] == text[:-1]).all(axis=1)))
        runs.append((numbers, np.where(same, WIDTH, shared).tolist(), item["doc"].tolist()))
        items.append(item)
        texts.append(text)
    docs, starts, lengths, firsts, owner = [], [], [], [], SEVERAL
    for run, i, doc, equal in merge_runs(runs):
        if not equal:
            owner = doc
        if doc > owner:
            docs.append(doc)
            starts.append(items[run]["at"][i])
            lengths.append(texts[run][i, -1])
        elif keep_first:
            firsts.append((run, i))
    rows = [
        (doc, a.tobytes(), n.tobytes(), None, None)
        for doc, a, n in _grouped(np.array(docs, np.int64), np.array(starts, np.int32), np.array(lengths, np.int32))
    ]
    for run, i in firsts:
        item, text = items[run][i], texts[run][i]
        rows.append((int(item["doc"]), item["at"].tobytes(), None, int(item["anchor"].view(np.int64)), text[: text[-1]].tobytes()))
    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.binary()]
    columns = list(zip(*rows, strict=True)) or [()] * 5
    names = ["doc", "starts", "lengths", "anchor", "string"]
    merged = pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)
    none = [pa.nulls(len(settled), k) for k in kinds[3:]]
    return pa.concat_tables([pa.table([settled["doc"], settled["x"], settled["y"], *none], names=names), merged])


_MERGED_SQL = "doc long, starts binary, lengths binary, anchor long, string binary"


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc``, ``starts`` and ``lengths`` (packed 32-bit numbers) of bytes that earlier documents have.

    ``documents`` has columns ``doc`` (long) and ``text``.
    """
    spark = documents.sparkSession
    total, size = documents.agg(F.count("*"), F.sum(F.octet_length("text"))).head()
    # A task holds one range at a time, so there are more of them in a larger corpus.
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts, groups = (max(least, (size or 0) // n) for n in (RANGE_BYTES, GROUP_BYTES))
    # Ranges of about equal size, from a sample of strings of bounded size.
    place = F.pmod(F.xxhash64("doc"), F.length(F.encode("text", "utf-8")) - 8).cast("int") + 1
    sample = (
        documents.where(F.pmod(F.xxhash64("doc", F.lit(1)), F.lit(1_000_000)) < SAMPLED * 1_000_000 // max(total, 1) + 1)
        .where(F.octet_length("text") > 8)
        .select(F.encode("text", "utf-8").substr(place, F.lit(8))).limit(4 * SAMPLED).collect()
    )
    heads = sorted(int.from_bytes(bytes(r[0]).ljust(8, b"\0"), "big") for r in sample)
    bounds = np.array(sorted({heads[len(heads) * i // parts] for i in range(1, parts)}) if heads else [], np.uint64)

    def cut(texts: pa.Table, repeated: pa.Table) -> pa.Table:
        """Sorted runs of those segments of a group of documents whose anchor other documents have."""
        if not len(texts) or not len(repeated):
            return _SENT.empty_table()
        known = np.sort(np.concatenate([unpack_placed(x.as_py()) for x in repeated["anchors"]]))
        ids = texts["doc"].to_numpy()

        def slices():
            for first, _, data, offsets in text_slices(texts["text"]):
                text, start, length, key = segments(data, offsets)
                placed = placed_anchors(key, ids[first + text])
                chosen = known[np.minimum(np.searchsorted(known, placed), len(known) - 1)] == placed
                text, start, length, key = text[chosen], start[chosen], length[chosen], key[chosen]
                item = np.zeros(len(text), _ITEM)
                item["anchor"], item["doc"], item["at"] = key, ids[first + text], start - offsets[text]
                yield _padded(data, start, length), item

        return pa.Table.from_batches(_runs(slices(), bounds), _SENT)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def slices():
            for batch in batches:
                for first, end, data, offsets in text_slices(batch.column(2)):
                    strings = np.diff(offsets) - STRING_BYTES + 1
                    row = np.repeat(np.arange(end - first), strings)
                    shift = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
                    item = np.zeros(len(row), _ITEM)
                    item["doc"] = batch.column(0).to_numpy()[first + row]
                    at = np.array([int.from_bytes(x, "little") for x in batch.column(1).slice(first, end - first).to_pylist()])
                    item["at"] = at[row] + shift
                    yield _padded(data, offsets[row] + shift, np.full(len(row), STRING_BYTES)), item

        return _runs(slices(), bounds)

    def sort(sent: DataFrame, keep_first: bool) -> tuple[DataFrame, DataFrame]:
        # A compressed table takes a fraction of a checkpoint's room.
        merged = stored(sent.groupBy("part").applyInArrow(lambda t: _merge(t, keep_first), _MERGED_SQL), "suffixes")
        return merged.where("string IS NULL").select("doc", "starts", "lengths"), merged.where("string IS NOT NULL")

    dealt = documents.select("doc", "text", group_of(F.pmod("doc", F.lit(2**31 - 1)), groups).cast("int").alias("group"))
    candidates = dealt.groupBy("group").cogroup(_repeated_anchors(documents, parts, groups).groupBy("group"))
    whole, firsts = sort(candidates.applyInArrow(cut, _SENT_SQL), keep_first=True)
    # Over a window the strings are moved once, not a second time for a join.
    same_anchor = Window.partitionBy("anchor")
    holders = firsts.withColumns({"a": F.min("doc").over(same_anchor), "b": F.max("doc").over(same_anchor)})
    differing = holders.where("a < b").select("doc", "starts", "string")
    single, _ = sort(differing.mapInArrow(expand, _SENT_SQL), keep_first=False)
    return whole.unionByName(single)


def remove_repeated_bytes(documents: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the bytes left) of every document."""
    checkpoint_root(documents.sparkSession)
    limit_batches(documents.sparkSession)
    texts = documents.select(F.col(key).cast("long").alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    spans = repeated_spans(texts.where("doc IS NOT NULL")).groupBy("doc").agg(F.collect_list(F.struct("starts", "lengths")).alias("spans"))

    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")
    def remove(column: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(column, spans, strict=True):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            for span in own.as_py() or ():
                starts, lengths = (np.frombuffer(span[x], np.int32) for x in ("starts", "lengths"))
                np.add.at(change, starts, 1)
                np.add.at(change, starts + lengths, -1)
            gone = np.cumsum(change[:-1]) > 0
            runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])) if len(gone) else 0
            out.append({"n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": runs, "kept": data[~gone].tobytes()})
        kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
        return pa.array(out, kind)

    return texts.join(spans, "doc", "left").select(F.col("doc").alias(key), remove("text", "spans").alias("r")).select(key, "r.*")
