"""Groups of near-duplicate texts: banded MinHash candidates, odd sketches, exact confirmation.

A text is the set of its distinct five-word shingles. Two texts are linked if
their sets have a Jaccard similarity of at least ``similarity``, and groups are
the connected components of the links.

1. Texts with the same set are one class, and one of each goes on.
2. MinHash samples are cut into bands; texts that agree on a band are candidates.
   Most bands belong to one text only, so packed keys tell first which are shared.
3. The samples are also folded into an odd sketch: a bitmap in which each sample
   flips one bit. The bits in which two sketches differ estimate how much their
   sets do, most precisely where they hardly do. Pairs clearly below the limit go.
4. The remaining pairs are confirmed on the full sets.

In a band that many texts share, each is first compared only with one of them,
another in every band and round; that already connects a large group. Only texts
that are then still apart, though they share a band, are compared with all of its
other groups. Large groups therefore cost about their size, and no link between
groups is lost.

Defined results: a text without words has an empty set and is alone; one with
fewer words than a shingle has its whole sequence as the only one; rows repeated
with one key count as one text; a text without a key is in no group and is kept; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import comb, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcompare.llm.components import connected_components
from tabcompare.llm.textbytes import Hasher, limit_batches, mix, shingles, text_slices, word_ranges
from tabcompare.workspace import checkpoint_root, stored


#: Rounds in which the texts of a band are compared with one of them.
HUB_ROUNDS = 1
#: Texts still apart are compared in packs of about this many bytes of shingle sets.
PACK_BYTES = 1 << 20
#: Shares in which the texts around one group are dealt to tasks.
SALTS = 64
#: Band keys that a task holds before it deals them, and about how many are then compared in one group.
HELD_KEYS = 1 << 20
GROUP_KEYS = 1 << 18


@dataclass(frozen=True)
class Banding:
    """How sets are sampled and compared.

    With the defaults a pair at similarity 0.75 shares no band once in 190,000
    pairs, and more similar ones far more rarely. The sketches lose at most as many.
    """

    similarity: float = 0.75
    shingle_words: int = 5
    bands: int = 32
    rows: int = 4
    #: 64-bit words of the odd sketch.
    sketch_words: int = 8

    @property
    def samples(self) -> int:
        return self.bands * self.rows

    @property
    def banding_miss(self) -> float:
        """Share of the pairs at the limit that agree on no band."""
        return (1 - self.similarity**self.rows) ** self.bands

    @property
    def least_estimate(self) -> float:
        """Estimate below which the sketches lose no more of the pairs at the limit than the bands do."""
        return _least_estimate(self)


@lru_cache
def _least_estimate(banding: Banding) -> float:
    bits, k, s = 64 * banding.sketch_words, banding.samples, banding.similarity
    at = np.arange(bits + 1)
    # Every sample that differs flips a bit for each text; a flipped bit can flip back.
    state, differing = (at == 0).astype(float), np.zeros(bits + 1)
    for unequal in range(k + 1):
        differing += comb(k, unequal) * (1 - s) ** unequal * s ** (k - unequal) * state
        for _ in range(2):
            up, down = state * (bits - at) / bits, state * at / bits
            state = np.append(0, up[:-1]) + np.append(down[1:], 0)
    above = np.cumsum(differing[::-1])[::-1] - differing
    most = int(np.argmax(above <= banding.banding_miss))
    # Between that many bits and the next number.
    return 1 + bits / (4 * k) * log(max(1 - (2 * most + 1) / bits, 1e-6))


def distinct_shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, with A-Z in lower case, and offsets into them."""
    starts, ends, words = word_ranges(data, offsets)
    hashes, bounds = shingles(Hasher(data, fold_case=True).ranges(starts, ends), words, width)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][bounds[:-1] < len(hashes)]] = True
    return hashes[new], np.concatenate(([0], np.cumsum(new)))[bounds]


def sketches(hashes: np.ndarray, bounds: np.ndarray, banding: Banding) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketch of every set that isn't empty."""
    k = banding.samples
    draw = np.random.default_rng(20)
    factors = draw.integers(0, 1 << 32, k, np.uint32) | np.uint32(1)
    shifts = draw.integers(0, 1 << 32, k, np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    x = (hashes >> np.uint64(32)).astype(np.uint32)
    samples = np.empty((len(full), k), np.uint32)
    for i in range(k):
        samples[:, i] = np.minimum.reduceat(x * factors[i] + shifts[i], bounds[full]) if len(full) else 0
    wide = samples.astype(np.uint64)
    keys = np.zeros((len(full), banding.bands), np.uint64) + np.arange(1, banding.bands + 1, dtype=np.uint64)
    for row in range(banding.rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + wide[:, row :: banding.rows])
    # Each sample flips the bit that it and its position choose.
    bits = 64 * banding.sketch_words
    flipped = (mix(wide + (np.arange(k, dtype=np.uint64) << np.uint64(32))) % np.uint64(bits)).astype(np.int64)
    parity = np.bincount((np.arange(len(full))[:, None] * bits + flipped).ravel(), minlength=len(full) * bits) & 1
    packed = np.packbits(parity.astype(bool).reshape(len(full), -1), axis=1).view(np.int64)
    return keys.view(np.int64), packed


def _lists(values: np.ndarray, present: np.ndarray) -> pa.Array:
    """One list of 64-bit numbers for each row of ``values`` where present, else null."""
    width = values.shape[1]
    offsets = np.concatenate(([0], np.cumsum(present * width)))
    mask = pa.array(np.append(~present, False))
    return pa.ListArray.from_arrays(
        pa.array(offsets.astype(np.int32), mask=mask.to_numpy(zero_copy_only=False)), pa.array(values.ravel(), pa.int64())
    )


def _describe(banding: Banding):
    @F.arrow_udf("struct<n:bigint,set_key:binary,bands:binary,sketch:array<bigint>>")
    def describe(texts: pa.Array) -> pa.Array:
        parts = []
        for _, _, data, offsets in text_slices(texts):
            hashes, bounds = distinct_shingles(data, offsets, banding.shingle_words)
            sizes = np.diff(bounds)
            sums = [np.cumsum(np.append(np.uint64(0), h))[bounds] for h in (hashes, mix(hashes + np.uint64(1)))]
            key = np.column_stack([np.diff(s) for s in sums])
            bands, sketch = sketches(hashes, bounds, banding)
            full = sizes > 0
            packed = iter(bands)
            parts.append(
                pa.StructArray.from_arrays(
                    [
                        pa.array(sizes, pa.int64()),
                        pa.array([k.tobytes() if f else None for k, f in zip(key, full, strict=True)], pa.binary()),
                        pa.array([next(packed).tobytes() if f else None for f in full], pa.binary()),
                        _lists(sketch, full),
                    ],
                    names=["n", "set_key", "bands", "sketch"],
                )
            )
        kind = pa.struct([("n", pa.int64()), ("set_key", pa.binary()), ("bands", pa.binary()), ("sketch", pa.list_(pa.int64()))])
        return pa.concat_arrays([p.cast(kind) for p in parts]) if parts else pa.array([], kind)

    return describe


def shared_bands(described: DataFrame, parts: int) -> DataFrame:
    """``band`` and ``mark`` of every set that has a band in common with another one.

    ``described`` has the ``mark`` of every set, a 32-bit hash, and its ``bands``. Half of a
    key and the mark travel as one number, packed by the other half into ``parts`` groups.
    If several sets of one task have a key, the task settles them and sends one on, so a
    band of very many sets is no large group. Keys that agree by chance only add candidates.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            part, entry = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            order = np.lexsort((entry, part))
            part, entry = part[order], entry[order]
            new = np.append(True, (part[1:] != part[:-1]) | (entry[1:] != entry[:-1]))
            part, entry = part[new], entry[new]
            first = np.append(True, (part[1:] != part[:-1]) | (entry[1:] >> np.uint64(32) != entry[:-1] >> np.uint64(32)))
            several = ~(first & np.append(first[1:], True))
            bands = part[several] << 32 | (entry[several] >> np.uint64(32)).astype(np.int64)
            rows = [(-1 - int(bands[0]), bands.tobytes(), entry[several].astype(np.uint32).tobytes())] if len(bands) else []
            part, entry = part[first], entry[first]
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            rows += [(int(part[a]), entry[a:b].tobytes(), None) for a, b in zip(starts, np.append(starts[1:], len(part)), strict=True)]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.binary(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "keys", "marks"])

        for batch in batches:
            if not len(batch):
                continue
            keys = np.frombuffer(b"".join(batch.column("bands").to_pylist()), np.uint64)
            marks = np.repeat(batch.column("mark").to_numpy().view(np.uint32).astype(np.uint64), len(keys) // len(batch))
            held.append((((keys >> np.uint64(32)) % np.uint64(parts)).astype(np.int64), keys << np.uint64(32) | marks))
            if sum(len(k) for k, _ in held) > HELD_KEYS:
                yield from flush()
        if held:
            yield from flush()

    def meet(table: pa.Table) -> pa.Table:
        keys = b"".join(table["keys"].to_pylist())
        if pc.any(pc.is_valid(table["marks"])).as_py():
            bands, marks = np.frombuffer(keys, np.int64), np.frombuffer(b"".join(table["marks"].to_pylist()), np.int32)
        else:
            entry = np.unique(np.frombuffer(keys, np.uint64))
            half = (entry >> np.uint64(32)).astype(np.int64)
            same = half[1:] == half[:-1]
            shared = np.append(False, same) | np.append(same, False)
            bands, marks = table["part"][0].as_py() << 32 | half[shared], entry[shared].astype(np.uint32).view(np.int32)
        return pa.table({"band": pa.array(bands, pa.int64()), "mark": pa.array(marks, pa.int32())})

    dealt = described.select("mark", "bands").mapInArrow(deal, "part long, keys binary, marks binary")
    return dealt.groupBy("part").applyInArrow(meet, "band long, mark int").distinct()


def estimated_similarity(a: Column, b: Column, banding: Banding) -> Column:
    """Jaccard similarity from the number of bits in which two odd sketches differ."""
    bits = 64 * banding.sketch_words
    differing = sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(1, banding.sketch_words)), F.bit_count(a[0].bitwiseXOR(b[0])))
    # Flips that met in one bit cancelled out; the logarithm allows for them.
    flips = F.log(F.greatest(F.lit(1) - differing * 2.0 / bits, F.lit(1e-6))) * (-bits / 2)
    return F.lit(1) - flips / (2 * banding.samples)


def shingle_sets(texts: DataFrame, banding: Banding) -> DataFrame:
    """The full shingle set of every text, as sorted 64-bit hashes in one binary value."""

    @F.arrow_udf("binary")
    def shingle_set(column: pa.Array) -> pa.Array:
        sets = []
        for _, _, data, offsets in text_slices(column):
            hashes, bounds = distinct_shingles(data, offsets, banding.shingle_words)
            sets += [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.array(sets, pa.binary())

    return texts.select("id", shingle_set("text").alias("set"))


def confirmed(pairs: DataFrame, sets: DataFrame, banding: Banding) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right, strict=True):
            both = np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y)])
            both.sort()
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            out.append(shared >= banding.similarity * (len(both) - shared) - 1e-9)
        return pa.array(out, pa.bool_())

    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("set").alias("y")), "b")
        .where(similar("x", "y"))
        .select("a", "b")
    )


def packs_of_large(around: DataFrame) -> DataFrame:
    """``main``, ``salt`` and ``packs`` of every family of texts that one pack can't hold.

    Salted, as one family may hold a large part of all texts. The many small families
    have no row, so this table stays small enough to be broadcast.
    """
    packs = around.groupBy("main").agg(F.ceil(F.sum(F.length("set") + 256) / PACK_BYTES).alias("packs"))
    return packs.where("packs > 1").select("main", "packs", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))


def links_of_apart(placed: DataFrame, described: DataFrame, banding: Banding) -> DataFrame:
    """Links between texts that share a band but are in different groups.

    ``placed`` has ``band``, ``id`` and ``group``; ``described`` has ``id``, ``sketch`` and ``set``.
    Around the main group of every mixed band lie the texts apart from it. They are
    compared with each other and with that group in packs of bounded size, so a large
    group is spread over many tasks and pairs never become rows.
    """
    sizes = placed.select("group", "id").distinct().groupBy("group").agg(F.count("*").alias("size"))
    # The largest group of all that meet in a band: one family of texts then has one centre.
    mixed = (
        placed.join(sizes, "group")
        .groupBy("band")
        .agg(F.min("group").alias("g"), F.max("group").alias("h"), F.max(F.struct("size", "group"))["group"].alias("main"))
        .where("g != h").select("band", "main")
    )
    around = placed.join(mixed, "band").select("main", "id", "group").distinct().join(described, "id")
    packed = (
        around.withColumn("salt", F.pmod(F.xxhash64("id", F.lit("salt")), F.lit(SALTS)).cast("int"))
        .join(packs_of_large(around), ["main", "salt"], "left")
        .withColumn("packs", F.coalesce("packs", F.lit(1)))
        .withColumn("apart", F.col("group") != F.col("main"))
        .groupBy("main", "apart", F.pmod(F.xxhash64("id"), F.col("packs")).alias("pack"))
        .agg(F.collect_list(F.struct("id", F.xxhash64("group").alias("g"), "sketch", "set")).alias("texts"))
        .checkpoint()
    )

    @F.arrow_udf("array<struct<i:int,j:int>>")
    def links(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            [_linked_texts(a.values, b.values, banding) for a, b in zip(left, right, strict=True)],
            pa.list_(pa.struct([("i", pa.int32()), ("j", pa.int32())])),
        )

    left = packed.where("apart").select("main", F.col("pack").alias("p"), F.col("texts").alias("x"))
    right = packed.select("main", "apart", "pack", F.col("texts").alias("y"))
    return (
        left.join(right, "main").where("NOT apart OR p <= pack")
        .withColumn("found", links("x", "y")).where(F.size("found") > 0)
        .select(F.explode(F.transform("found", lambda f: F.struct(F.get("x", f["i"])["id"].alias("a"), F.get("y", f["j"])["id"].alias("b")))).alias("link"))
        .select("link.*")
    )


def _linked_texts(left: pa.Array, right: pa.Array, banding: Banding) -> list[dict]:
    """Positions of similar texts of two packs, one for each text and group it reaches."""
    groups = [side.field("g").to_numpy() for side in (left, right)]
    sketch = [side.field("sketch").flatten().to_numpy().reshape(-1, banding.sketch_words).view(np.uint64) for side in (left, right)]
    sets = [[np.frombuffer(v.as_buffer(), np.uint64) for v in side.field("set")] for side in (left, right)]
    # Bits that differ at the least similarity worth confirming.
    bits = 64 * banding.sketch_words
    most = bits / 2 * (1 - np.exp(-4 * banding.samples * (1 - banding.least_estimate) / bits))
    found = []
    for i, own in enumerate(sets[0]):
        differing = np.bitwise_count(sketch[0][i] ^ sketch[1]).sum(axis=1)
        near = np.flatnonzero((differing <= most) & (groups[1] != groups[0][i]))
        if not len(near):
            continue
        others = [sets[1][j] for j in near]
        sizes = np.array([len(o) for o in others])
        every = np.concatenate(others)
        at = np.minimum(np.searchsorted(own, every), len(own) - 1)
        shared = np.add.reduceat((own[at] == every).astype(np.int64), np.cumsum(sizes) - sizes)
        similar = shared >= banding.similarity * (len(own) + sizes - shared) - 1e-9
        _, first = np.unique(groups[1][near[similar]], return_index=True)
        found += [{"i": i, "j": int(j)} for j in near[similar][first]]
    return found


def similar_groups(texts: DataFrame, banding: Banding = Banding()) -> DataFrame:
    """Group the texts of a table with columns ``id`` (unique, orderable) and ``text``.

    Returns ``id``, ``n_shingles`` and ``component_id``, the smallest id of the group (null without an id).
    """
    checkpoint_root(texts.sparkSession)
    limit_batches(texts.sparkSession)
    described = stored(texts.select("id", _describe(banding)("text").alias("d")).select("id", "d.*"), "described")
    filled = described.where("set_key IS NOT NULL AND id IS NOT NULL")
    classes = stored(
        filled.groupBy("set_key").agg(F.min(F.struct("id", "sketch")).alias("first")).select("set_key", "first.*"), "classes"
    )
    # Two similar sets with one mark would be taken for one: that happens once in four billion pairs.
    mark = F.hash("set_key").alias("mark")
    shared = shared_bands(filled.select(mark, "bands"), described.count() * banding.bands // GROUP_KEYS + 1)
    members = stored(shared.join(classes.select("id", mark), "mark").select("id", "band"), "members")
    in_bands = members.select("id").distinct()
    sketch_of = stored(classes.join(in_bands, "id").select("id", "sketch"), "sketches")
    sets = stored(shingle_sets(texts.join(in_bands, "id"), banding), "sets")

    placed = members.withColumn("group", F.col("id"))
    links = None
    for turn in range(HUB_ROUNDS):
        # One member of each band, another in every round; all others are compared with it.
        hubs = placed.groupBy("band").agg(F.min_by(F.struct("id", "group"), F.xxhash64("id", "band", F.lit(turn))).alias("hub"))
        near = (
            placed.join(hubs, "band").where("group != hub.group")
            .select(F.col("hub.id").alias("a"), F.col("id").alias("b")).distinct()
            .join(sketch_of.select(F.col("id").alias("a"), F.col("sketch").alias("x")), "a")
            .join(sketch_of.select(F.col("id").alias("b"), F.col("sketch").alias("y")), "b")
            .withColumn("similarity", estimated_similarity(F.col("x"), F.col("y"), banding))
            .where(F.col("similarity") >= banding.least_estimate)
            .groupBy("b").agg(F.max_by("a", F.struct("similarity", "a")).alias("a"))
        )
        new = confirmed(near, sets, banding)
        links = (new if links is None else links.unionByName(new)).checkpoint()
        found = connected_components(links)
        placed = (
            members.join(found, "id", "left").select("band", "id", F.coalesce("component_id", "id").alias("group")).checkpoint()
        )

    groups = connected_components(links.unionByName(links_of_apart(placed, sketch_of.join(sets, "id"), banding)))
    by_class = classes.select("set_key", "id").join(groups, "id", "left").select(
        "set_key", F.coalesce("component_id", "id").alias("component_id")
    )
    return described.select("id", F.col("n").alias("n_shingles"), "set_key").join(by_class, "set_key", "left").select(
        "id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")
    )


def mark_near_duplicates(documents: DataFrame, key: str = "doc_id", text_col: str = "text", banding: Banding = Banding()) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` (true for the first of each group) for every document."""
    texts = documents.select(F.col(key).alias("id"), F.col(text_col).alias("text"))
    return similar_groups(texts, banding).select(
        F.col("id").alias(key), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
