"""Toxicity by compression distance.

Zstandard's trainer builds two dictionaries, one for toxic and one for ordinary
text. Both hold the same background, trained on windows of ordinary texts, so
common wording costs the same with either. Each adds a part trained on the
passages typical of its own class: words that a text of this class holds
``CONTRAST`` times as often as a text of the other.

Every window of a text is compressed with both. The thresholds that a
difference in length must reach, and their weights, are calibrated on labelled
texts that the dictionaries have not seen.

Fitting uses a bounded sample of labelled rows (``per_class`` for each label).
Every text is scored whole.

Defined results: a null or empty text has no windows and scores like a text
whose windows never differ; repeated texts score alike; without labelled rows of
both classes every score is 0; an empty table gives an empty result; a word
longer than a window is cut.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcompare.llm.textbytes import text_slices, word_ranges

#: Below 64 bytes zstandard leaves unmatched bytes as they are, so lengths differ by matches alone.
WINDOW_BYTES = 48
BACKGROUND_BYTES = 16_384
CLASS_BYTES = 1024
#: How many times as often texts of a class hold the words of its typical passages.
CONTRAST = 20
#: Bytes by which a window must be shorter with one dictionary to count for its class.
TOXIC_STEPS = (2, 4, 6)
ORDINARY_STEPS = (2, 4)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every window, and the text it belongs to.

    A window begins at the first word start of each stretch of ``WINDOW_BYTES``.
    """
    starts, _, word_offsets = word_ranges(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(word_offsets))
    stretch = (starts - offsets[text]) // WINDOW_BYTES
    first = np.ones(len(starts), bool)
    first[1:] = (text[1:] != text[:-1]) | (stretch[1:] != stretch[:-1])
    begins, text = starts[first], text[first]
    ends = np.minimum(np.append(begins[1:], len(data)), offsets[text + 1])
    return np.column_stack([begins, ends - begins]).astype(np.uint64), text


def _trained(samples: list[bytes], size: int, segment: int, piece: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples, k=segment, d=piece).as_bytes()
    except zstandard.ZstdError:
        # Too little text to choose from: all of it is the dictionary.
        return b"".join(samples)[-size:]


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """Contents of the toxic and of the ordinary dictionary."""
    words = [[[w.strip(".,;:!?\"'()") for w in t.lower().split()] for t in texts] for texts in (toxic, ordinary)]
    inside = [Counter(w for text in texts for w in set(text)) for texts in words]

    def typical(own: int) -> list[bytes]:
        other = 1 - own
        # One more text of the other class is taken to hold each word, so rare words are typical of neither.
        least = {w: CONTRAST * (inside[other][w] + 1) / len(words[other]) * len(words[own]) for w in inside[own]}
        return [(" " + " ".join(w for w in text if inside[own][w] >= least[w]) + " ").encode() for text in words[own]]

    background = []
    for _, _, data, offsets in text_slices(pa.array(ordinary, pa.string())):
        folded = _LOWER[data].tobytes()
        background += [folded[int(at) : int(at + n)] for at, n in _windows(data, offsets)[0]]
    shared = _trained(background, BACKGROUND_BYTES, 32, 8)
    return _trained(typical(0), CLASS_BYTES, 24, 6) + shared, _trained(typical(1), CLASS_BYTES, 24, 6) + shared


#: Two per toxic step (number and share of windows), one per ordinary step, and the mean difference.
FEATURES = 2 * len(TOXIC_STEPS) + len(ORDINARY_STEPS) + 1


@dataclass
class CompressionDistance:
    """Both dictionaries and the calibration of their differences."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES + 1))

    def __post_init__(self):
        self._compressors = None

    def __getstate__(self):
        return (self.toxic, self.ordinary, self.weights)

    def __setstate__(self, state):
        self.toxic, self.ordinary, self.weights = state
        self._compressors = None

    def _lengths(self, data: bytes, segments: np.ndarray) -> list[np.ndarray]:
        if self._compressors is None:
            settings = zstandard.ZstdCompressionParameters.from_level(
                3,
                source_size=WINDOW_BYTES,
                dict_size=max(len(self.toxic), len(self.ordinary)),
                min_match=4,
                strategy=zstandard.STRATEGY_LAZY,
                write_content_size=False,
                write_checksum=False,
                write_dict_id=False,
            )
            self._compressors = [
                zstandard.ZstdCompressor(
                    compression_params=settings,
                    dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                )
                for content in (self.toxic, self.ordinary)
            ]
        windows = zstandard.BufferWithSegments(data, segments.tobytes())
        return [
            np.fromiter(map(len, c.multi_compress_to_buffer(windows, threads=1)), np.int64, len(segments))
            for c in self._compressors
        ]

    def differences(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """``FEATURES`` numbers for each text, from how much shorter its windows are with either dictionary."""
        n = len(offsets) - 1
        segments, text = _windows(data, offsets)
        if not len(text):
            return np.zeros((n, FEATURES))
        toxic, ordinary = self._lengths(_LOWER[data].tobytes(), segments)
        saved, windows = ordinary - toxic, np.maximum(np.bincount(text, minlength=n), 1)
        for_toxic = [np.bincount(text, saved >= step, n) for step in TOXIC_STEPS]
        for_ordinary = [np.bincount(text, saved <= -step, n) for step in ORDINARY_STEPS]
        counts = [np.log1p(c) for c in (*for_toxic, *for_ordinary)]
        return np.column_stack([*counts, *(c / windows for c in for_toxic), np.bincount(text, saved, n) / windows])

    def calibrate(self, differences: np.ndarray, toxic: np.ndarray, ridge: float = 0.1) -> None:
        """Logistic regression on the differences, by Newton steps, for one toxic text in five."""
        middle, spread = differences.mean(axis=0), differences.std(axis=0) + 1e-9
        x, y = np.column_stack([(differences - middle) / spread, np.ones(len(toxic))]), toxic.astype(float)
        share = np.where(toxic, 0.2 / max(toxic.sum(), 1), 0.8 / max((~toxic).sum(), 1)) * len(y)
        w = np.zeros(FEATURES + 1)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            hessian = (x * (share * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
            w += np.clip(np.linalg.solve(hessian, x.T @ (share * (y - p)) - ridge * w), -5, 5)
        self.weights = np.append(w[:-1] / spread, w[-1] - (w[:-1] * middle / spread).sum())

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.differences(data, offsets) @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit_distance(texts: list[str], toxic: list[bool]) -> CompressionDistance | None:
    """Train the dictionaries on three quarters of the texts and calibrate on the others."""
    marked = np.array(toxic, bool)
    order = np.argsort(~marked, kind="stable")
    calibrates = np.arange(len(order)) % 4 == 1
    seen, held = order[~calibrates], order[calibrates]
    if not all(0 < marked[part].sum() < len(part) for part in (seen, held)):
        return None
    model = CompressionDistance(*train_dictionaries([texts[i] for i in seen if marked[i]], [texts[i] for i in seen if not marked[i]]))
    differences = [model.differences(d, o) for _, _, d, o in text_slices(pa.array([texts[i] for i in held], pa.string()))]
    model.calibrate(np.vstack(differences), marked[held])
    return model


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    train_on: Column,
    key: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    per_class: int = 1500,
) -> DataFrame:
    """Add ``score`` (0 to 1) to every row of ``documents``.

    Learns from the rows of ``labels`` (``key``, ``label_col`` 0 or 1) where ``train_on`` holds.
    """
    usable = labels.where(train_on & F.col(label_col).isin(0, 1)).select(key, label_col)
    counts = {r[0]: r[1] for r in usable.groupBy(label_col).count().collect()}
    share = F.when(F.col(label_col) == 1, per_class / max(counts.get(1, 0), 1)).otherwise(per_class / max(counts.get(0, 0), 1))
    drawn = usable.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000 < share)
    # About 2 * per_class rows of an id and a label: small enough to send to every task.
    rows = (
        documents.select(F.col(key).alias("__key"), F.col(text_col).alias("__text"))
        .join(F.broadcast(drawn), F.col("__key") == F.col(key))
        .where("__text IS NOT NULL")
        .select("__key", "__text", label_col)
        .collect()
    )
    rows.sort(key=lambda r: r[0])
    model = documents.sparkSession.sparkContext.broadcast(fit_distance([r[1] for r in rows], [r[2] == 1 for r in rows]))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if model.value is None:
            return pa.array(np.zeros(len(texts)))
        parts = [model.value.scores(data, offsets) for _, _, data, offsets in text_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return documents.withColumn("score", score(F.col(text_col)))
