"""Language identification in two steps: the family, then the language within it.

Texts are described by how often their byte trigrams occur, hashed into a fixed
number of slots. Linear support vector machines, one for every pair of classes,
first choose the language family; those of that family's languages then decide
between the closely related ones.

The machines are fitted on the driver from a bounded sample of labelled rows
(``per_language`` for each language). Every text is scored whole on the
executors, many at a time.

Defined results: a null text or one without a letter is ``und`` with score 0, and
so is every text if nothing is labelled; a language in no known family forms one
of its own; rows with the same text get the same language.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcompare.llm.textbytes import FOLDED_VALUES, mix, text_slices

#: Language codes of the large European families.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
SLOTS = 4096
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[ord("A") : ord("Z") + 1] = _ASCII_LETTER[ord("a") : ord("z") + 1] = True


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members), language)


def trigram_profiles(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of unit length per text: square roots of its hashed trigram shares."""
    n = len(offsets) - 1
    counts = np.zeros((n, SLOTS), np.float32)
    if len(data) >= 3:
        v = FOLDED_VALUES[data]
        slots = (mix(v[:-2] + v[1:-1] * np.uint64(3) + v[2:] * np.uint64(5)) >> np.uint64(52)).astype(np.int64)
        text = np.repeat(np.arange(n), np.diff(offsets))
        inside = text[:-2] == text[2:]
        cells = text[:-2][inside] * SLOTS + slots[inside]
        counts = np.bincount(cells, minlength=n * SLOTS).reshape(n, SLOTS).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_svm(x: np.ndarray, positive: np.ndarray, ridge: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights of a linear SVM (squared hinge loss) by accelerated gradient; the last is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1, -1).astype(np.float32)
    # Both classes count the same, however many rows each has.
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - (ridge * ahead - 2 * (x.T @ (share * y * slack))) / (ridge + 4)
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


@dataclass
class PairwiseSvm:
    """One machine for each pair of classes; the class with the most support wins."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> PairwiseSvm:
        classes = sorted(set(labels))
        machines = []
        for a, b in combinations(classes, 2):
            rows = (labels == a) | (labels == b)
            machines.append(fit_svm(x[rows], labels[rows] == a))
        return cls(classes, np.array(machines, np.float32).reshape(-1, SLOTS + 1))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winning class of each row and its weakest margin as a probability."""
        k = len(self.classes)
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        against = np.full((len(x), k, k), np.inf, np.float32)
        for m, (a, b) in enumerate(combinations(range(k), 2)):
            against[:, a, b], against[:, b, a] = margins[:, m], -margins[:, m]
        support = np.clip(against, -1, 1)
        support[:, range(k), range(k)] = 0
        best = support.sum(axis=2).argmax(axis=1)
        weakest = against[np.arange(len(x)), best].min(axis=1)
        return best, np.where(np.isinf(weakest), 1.0, 1 / (1 + np.exp(-4 * np.clip(weakest, -10, 10))))


@dataclass
class LanguageModel:
    families: PairwiseSvm | None
    languages: dict[str, PairwiseSvm]

    @classmethod
    def fit(cls, texts: list[str], languages: list[str]) -> LanguageModel:
        if not texts:
            return cls(None, {})
        x = np.vstack([trigram_profiles(d, o) for _, _, d, o in text_slices(pa.array(texts, pa.string()))])
        labels = np.array(languages, object)
        family = np.array([family_of(x) for x in languages], object)
        return cls(
            PairwiseSvm.fit(x, family),
            {f: PairwiseSvm.fit(x[family == f], labels[family == f]) for f in sorted(set(family))},
        )

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        languages, scores = np.full(len(x), UNKNOWN, object), np.zeros(len(x))
        if self.families is None:
            return languages, scores
        family, sure = self.families.predict(x)
        for i, name in enumerate(self.families.classes):
            rows = np.flatnonzero(family == i)
            within = self.languages[name]
            best, score = within.predict(x[rows])
            languages[rows] = np.array(within.classes, object)[best]
            scores[rows] = score * sure[rows]
        return languages, scores


def labelled_sample(labelled: DataFrame, label: str, text: str, per_label: int, seed: int = 0) -> list:
    """About ``per_label`` rows of every label value, chosen by a hash of the text, on the driver."""
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, per_label / n)])
    draw = F.pmod(F.xxhash64(F.col(text), F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    return labelled.where(draw < share[F.col(label)]).select(text, label).collect()


def identify_language(
    documents: DataFrame,
    train_on: Column,
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 600,
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, learning from labelled rows where ``train_on`` holds."""
    usable = documents.where(train_on & F.col(lang_col).isNotNull() & F.rlike(text_col, F.lit(r"\p{L}")))
    sample = labelled_sample(usable, lang_col, text_col, per_language)
    model = documents.sparkSession.sparkContext.broadcast(LanguageModel.fit([r[0] for r in sample], [r[1] for r in sample]))

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = [], []
        for first, _, data, offsets in text_slices(texts):
            found, score = model.value.predict(trigram_profiles(data, offsets))
            letters = np.concatenate(([0], np.cumsum(_ASCII_LETTER[data])))[offsets]
            for i in np.flatnonzero(letters[1:] == letters[:-1]):
                if not _LETTER.search(texts[first + int(i)].as_py() or ""):
                    found[i], score[i] = UNKNOWN, 0.0
            languages += found.tolist()
            scores += score.tolist()
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return (
        documents.withColumn("__language", predict(F.col(text_col)))
        .withColumns({"lang_pred": F.col("__language.lang"), "score": F.col("__language.score")})
        .drop("__language")
    )
