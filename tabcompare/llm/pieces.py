"""Byte-level BPE ids of many texts at once.

Tokens never cross the pieces into which a text is split, and texts repeat their
pieces. All pieces of a slice of texts are found and hashed in a few numpy passes;
a worker then encodes each distinct piece once and puts the ids of every text
together from what it remembers. What it remembers is bounded by ids and pieces,
and forgotten as a whole when full.

Pieces are told apart by a 64-bit hash. Among 200,000 remembered pieces a new one
meets an equal hash once in 10**13.

Byte-level models work on characters: every byte stands for one printable character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers.models import Model

from tabcompare.llm.textbytes import Hasher, text_slices

#: Texts are split into these pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LETTER, NUMBER, SPACE = 1, 2, 3

#: What a worker remembers at most before it starts anew.
REMEMBERED_PIECES = 200_000
REMEMBERED_IDS = 2_000_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it is one, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point, as the tokenizers' own pattern engine sees it."""
    classes = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single_bytes = {bytes([i]): i for i in range(256)}
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        # Only what matches the pattern is encoded.
        found = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={}).encode_ordinary(every)
        classes[np.frombuffer(bytes(found).decode().encode("utf-32-le"), np.uint32)] = kind
    return classes


def _code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Code points of the characters that start at the given bytes and take more than one."""
    padded = np.append(data, np.zeros(3, np.uint8)).astype(np.uint32)
    a, b, c, d = (padded[at + i] for i in range(4))
    two = (a & 0x1F) << 6 | b & 0x3F
    three = (a & 0x0F) << 12 | (b & 0x3F) << 6 | c & 0x3F
    four = (a & 0x07) << 18 | (b & 0x3F) << 12 | (c & 0x3F) << 6 | d & 0x3F
    return np.where(a >= 0xF0, four, np.where(a >= 0xE0, three, two))


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First byte of every piece of the texts in a slice."""
    if not len(data):
        return np.zeros(0, np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at]
    classes = character_classes()
    kind = classes[lead]
    wide = np.flatnonzero(lead >= 0x80)
    kind[wide] = classes[_code_points(data, at[wide])]
    n = len(at)
    first = np.zeros(n + 1, bool)
    first[np.searchsorted(at, offsets)] = True
    space, blank = kind == SPACE, lead == 0x20
    begins = first[:n].copy()
    # White space begins a piece, and its last character another, to which words after a blank belong.
    begins[1:] |= space[1:] & ~space[:-1]
    begins[:-1] |= space[:-1] & ~space[1:] & ~first[1:-1]
    begins[1:] |= ~space[1:] & (kind[1:] != kind[:-1]) & ~blank[:-1]
    # An apostrophe that begins a piece takes the ending behind it.
    quote = np.flatnonzero(begins & (lead == ord("'")))
    text_end = np.flatnonzero(first)
    text_end = text_end[np.searchsorted(text_end, quote, side="right")]
    padded = np.append(lead, np.zeros(2, np.uint8))
    one, two = padded[quote + 1], padded[quote + 1].astype(np.uint16) << 8 | padded[quote + 2]
    short = np.isin(one, np.frombuffer(b"stmd", np.uint8)) & (quote + 1 < text_end)
    long = np.isin(two, [int.from_bytes(x, "big") for x in (b"re", b"ve", b"ll")]) & (quote + 2 < text_end)
    begins[quote[short | long] + 1] = False
    after = np.concatenate((quote[short] + 2, quote[long] + 3))
    begins[after[after < n]] = True
    return at[begins]


class PieceMemory:
    """Ids of texts, by the pieces that a byte-level model has encoded before."""

    def __init__(self, model: Model):
        self._model = model
        self._characters = np.array(list(map(ord, byte_characters())), np.uint16)
        self._forget()

    def _forget(self) -> None:
        self._slots: dict[int, int] = {}
        self._ids = np.zeros(0, np.int32)
        self._bounds = np.zeros(1, np.int64)

    def _learn(self, data: np.ndarray, hashes: list[int], starts: np.ndarray, ends: np.ndarray) -> None:
        # One character for each byte, so that byte positions cut it.
        characters = self._characters[data].tobytes().decode("utf-16-le")
        tokens = [[token.id for token in self._model.tokenize(characters[a:b])] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        known = len(self._slots)
        self._slots.update((h, known + i) for i, h in enumerate(hashes))
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        ids = np.fromiter(chain.from_iterable(tokens), np.int32, lengths.sum())
        self._ids = np.concatenate((self._ids, ids))
        self._bounds = np.concatenate((self._bounds, self._bounds[-1] + np.cumsum(lengths)))

    def encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice in a row, and each text's offsets into them."""
        starts = piece_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        if len(self._slots) > REMEMBERED_PIECES or len(self._ids) > REMEMBERED_IDS:
            self._forget()
        ends = np.append(starts[1:], len(data))
        hashes, where, of = np.unique(Hasher(data).ranges(starts, ends), return_index=True, return_inverse=True)
        distinct = hashes.tolist()
        new = np.flatnonzero([h not in self._slots for h in distinct])
        if len(new):
            self._learn(data, hashes[new].tolist(), starts[where[new]], ends[where[new]])
        slots = np.fromiter(map(self._slots.__getitem__, distinct), np.int64, len(distinct))[of]
        ids, bounds = gather(self._ids, self._bounds, slots)
        return ids, bounds[np.searchsorted(starts, offsets)]

    def encode_texts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and offsets of every slice of a column, in the order of its rows."""
        for _, _, data, offsets in text_slices(texts):
            yield self.encode_slice(data, offsets)


def gather(values: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given rows of a ragged array in a row, and offsets into them."""
    lengths = np.diff(bounds)[rows]
    out = np.concatenate(([0], np.cumsum(lengths)))
    return values[np.arange(out[-1]) + np.repeat(bounds[:-1][rows] - out[:-1], lengths)], out
