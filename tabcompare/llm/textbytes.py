"""Whole-batch text processing on the bytes of Arrow string columns.

A batch of texts is one array of UTF-8 bytes plus the range of each text, so
words, shingles and byte windows of thousands of texts are found and hashed in
a few numpy passes instead of one Python step per word.

Word separators are the bytes 0x20 and 0x09-0x0D. They never occur inside a
multi-byte character, so words are exact for any UTF-8 text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Texts are processed in slices of about this many bytes. Each takes about 100 times as much
#: memory for a moment, and idle workers keep what they once had.
SLICE_BYTES = 1 << 18

#: Bytes of a batch that Spark sends to a worker, unless the session sets a limit itself.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_U64 = np.uint64
_ODD = _U64(0x9E3779B97F4A7C15)
#: Base of the polynomial hash, and its inverse modulo 2**64.
_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=_U64) * _ODD)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


VALUES = _byte_values(False)
FOLDED_VALUES = _byte_values(True)

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, grown as needed and kept per process."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, _U64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def limit_batches(spark: SparkSession) -> None:
    """Keep batches of long texts small: both the engine and its workers hold several at once, outside the heap."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def release_memory() -> None:
    """Give freed memory back to the system: workers that wait for their next task would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of rows of about ``slice_bytes``.

    Offsets has one more entry than the run has rows. A null text is empty; a
    text longer than a slice comes alone and whole. After several runs, freed memory
    goes back to the system.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(binary)
    if n == 0:
        return
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[binary.offset : binary.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None and data_buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), n)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
    if offsets[-1] - offsets[0] > slice_bytes:
        release_memory()


class Hasher:
    """Hashes of any byte range of one slice, by differences of a running polynomial."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        n = len(data)
        terms = (FOLDED_VALUES if fold_case else VALUES)[data]
        terms *= _power(_BASE, n)
        self._sums = np.empty(n + 1, _U64)
        self._sums[0] = 0
        np.cumsum(terms, out=self._sums[1:])
        self._inverse = _power(_BASE_INVERSE, n + 1)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = self._sums[ends] - self._sums[starts]
        raw *= self._inverse[starts]
        return mix(raw + (ends - starts).astype(_U64) * _ODD)

    def windows(self, width: int) -> np.ndarray:
        """Hash of the ``width`` bytes from every position that has as many after it."""
        raw = self._sums[width:] - self._sums[:-width]
        raw *= self._inverse[: len(raw)]
        return mix(raw + _U64(width * int(_ODD) % (1 << 64)))


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's offsets into the words."""
    solid = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | cut[1:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | cut[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words of each text, and each text's offsets into them.

    A text with fewer words has one shingle, its whole sequence; a text without words none.
    """
    counts = np.diff(offsets)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate(([0], np.cumsum(sizes)))
    # The word at which each shingle starts.
    starts = np.arange(out_offsets[-1]) + np.repeat(offsets[:-1] - out_offsets[:-1], sizes)
    ends = np.minimum(starts + width, np.repeat(offsets[1:], sizes))
    total = np.zeros(len(starts), _U64)
    for i in range(width):
        at = starts + i
        inside = at < ends
        np.minimum(at, max(len(hashes) - 1, 0), out=at)
        total = total * _U64(_BASE) + np.where(inside, hashes[at] if len(hashes) else _U64(0), _U64(i + 1))
    return mix(total), out_offsets
