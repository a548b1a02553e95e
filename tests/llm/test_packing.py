"""Packing against the tokenizers library, brute force and the least number of sequences."""

import os
import random
from itertools import product

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tabcompare.llm import packing, pieces

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_pieces_equal_the_library_for_every_code_point():
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    draw = random.Random(1)
    letters = "ab1 \n\t'!s é漢t mdrevl'　😀  '"
    texts = ["", every, "".join(f"a{c}1 {c}" for c in every[:70_000]), "<|endoftext|> it's 'll've'", "x" * 5000]
    texts += ["".join(draw.choice(letters) for _ in range(draw.randint(0, 30))) for _ in range(5000)]
    tokenizer, got = library(), []
    for ids, bounds in pieces.PieceMemory(tokenizer.model).encode_texts(pa.array([*texts, None])):
        got += [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    assert got == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)] + [[]]


def test_fullest_combination_matches_all_combinations():
    draw = random.Random(2)
    for _ in range(200):
        counts = {draw.randint(1, 12): draw.randint(1, 3) for _ in range(4)}
        room = draw.randint(0, 30)
        chosen = packing.fullest_combination(counts, room)
        sums = (sum(n * k for n, k in zip(counts, used, strict=True)) for used in product(*(range(c + 1) for c in counts.values())))
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)
        assert all(k <= counts[n] for n, k in chosen.items())


def test_packed_documents(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices(["river", "stone", "Ökonomie", "漢字", "1234"], k=draw.choice([3, 20, 60, 400]))) for _ in range(300)]
    # Made-up odd rows: nulls, empty and equal texts, one id twice, and a column named like a result.
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(900, None, 7), (901, "", 7), (None, texts[0], 7), (5, texts[5], 7)]
    table = spark.createDataFrame(rows, "doc_id long, text string, offset long")
    packed = packing.pack_documents(table, VOCABULARY, capacity=256).toPandas()
    tokenizer = library()
    want = {}
    for i, text, _ in rows:
        want.setdefault(i, []).append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
    for i, group in packed.groupby(packed.doc_id.astype(object).where(packed.doc_id.notna(), None), dropna=False):
        copies = want[None if i != i else i]
        group = group.sort_values(["piece", "sequence_id"])
        for piece, same in group.groupby("piece"):
            for r in same.itertuples():
                assert np.frombuffer(r.ids, "<u4").tolist() == copies[0][r.start : r.start + r.length]
        assert group.length.sum() == sum(map(len, copies))
    assert packed.length.max() <= 256 and packed[packed.piece > 0].length.eq(256).all()
    for _, group in packed.sort_values("offset").groupby("sequence_id"):
        assert (group.offset == group.length.cumsum() - group.length).all() and group.length.sum() <= 256
    # Best fit with the longest pieces first is the usual packing.
    free = []
    for length in sorted(packed.length, reverse=True):
        fits = [(room, i) for i, room in enumerate(free) if room >= length]
        if fits:
            free[min(fits)[1]] -= length
        else:
            free.append(256 - length)
    assert packed.sequence_id.nunique() <= len(free)
    assert packing.pack_documents(table.limit(0), VOCABULARY).count() == 0
