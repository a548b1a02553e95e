"""Finding personal data and credentials in whole texts.

Four kinds have an exact form and are found by it: e-mail addresses, IPv4
addresses, payment card numbers (with a valid check digit) and international
phone numbers. A linear-chain conditional random field over the shapes of words
adds what has no fixed form, such as access keys and tokens, and differently
written numbers. It is trained in a moment on a small labelled table
and decodes the lines of many texts side by side. What it finds never replaces
or overlaps a span found by form.

Spans count code points and exclude their end.

Defined results: a null or empty text has no spans and stays as it is when
masked; equal texts get equal spans.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcompare.llm.crf import ChainCrf
from tabcompare.llm.textbytes import limit_batches, text_slices, word_ranges

KINDS = ("email", "ip", "card", "phone")
#: Labels of the random field; the first marks ordinary words.
LABELS = ("other", "email", "ip", "card", "phone", "secret")

# A match can only begin at the start of a run of digits, and never gives back digits it has
# read, so every pattern passes over a text once.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[str, int, int]


def valid_check_digit(digits: str) -> bool:
    """The Luhn test: from the right, every second digit doubled, digit sums add up to tens."""
    doubled = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(doubled[v] for v in values[1::2])) % 10 == 0


def _emails(text: str) -> list[Span]:
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    return found


def formal_spans(text: str) -> list[Span]:
    """Spans of the four kinds with an exact form, by start, then in the order of ``KINDS``."""
    found = _emails(text)
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m.groups()):
                found.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and valid_check_digit(digits):
                found.append(("card", *m.span()))
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


# Classes of bytes whose presence makes up the shape of a word.
_CLASSES = np.zeros(256, np.uint8)
for _bit, _members in enumerate(
    (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"@", b"+", b"-_", b".:/", b"\"'=`")
):
    _CLASSES[list(_members)] = 1 << _bit
_CLASSES[0x80:] = 1
_DIGIT_BIT, _AT_BIT = 4, 8
FEATURE_SIZES = [256, 64, 256, 256]


def word_shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per word: classes of bytes in it, length and share of digits, and the classes of its neighbours."""
    if not len(starts):
        return np.zeros((0, 4), np.int64)
    classes = _CLASSES[data]
    bounds = np.column_stack([starts, ends]).ravel()
    bounds = bounds[:-1] if bounds[-1] == len(data) else bounds
    shape = np.bitwise_or.reduceat(classes, bounds)[::2].astype(np.int64)
    digits = np.concatenate(([0], np.cumsum(classes == _DIGIT_BIT)))
    length = ends - starts
    share = (digits[ends] - digits[starts]) * 7 // length
    size = np.searchsorted([2, 4, 7, 11, 16, 24, 40], length)
    before, after = np.roll(shape, 1), np.roll(shape, -1)
    before[0] = after[-1] = 0
    return np.column_stack([shape, size * 8 + share, before, after])


def labelled_lines(n: int = 400, seed: int = 7) -> list[tuple[str, str]]:
    """The small training table: words with the label of each, both separated by spaces.

    All names, numbers and keys in it are made up.
    """
    draw = random.Random(seed)
    plain = (
        "please send the report to our office before monday und der Bericht ist fertig la maison est grande "
        "el coche nuevo está aquí The Then Please Der Una reading, writing. done; (maybe) all-day e.g. U.S. NASA "
        "Donaudampfschifffahrt Anticonstitutionnellement internationalisation electroencefalografista Überraschungsgäste "
        "WIEDERSEHEN!! THE!! AND!! word*** unquestionably### next%%% cell | row | https://www.example.org/page item: name's"
    ).split()
    numbers = "3 12 1999 2.0 2.0. 3, 12.50 10,000 1/2 50% v1.2 2024-03-05 12:30 #4 A4 3rd 555 (7) 1,234,567 $15 4.0.".split()
    digits = lambda k: "".join(draw.choice("0123456789") for _ in range(k))
    letters = lambda k, among: "".join(draw.choice(among) for _ in range(k))
    hexadecimal, alphabet, capitals = "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    forms = [
        ("email", lambda: f"{letters(6, alphabet)}.{digits(2)}@{letters(5, alphabet)}.example.com"),
        ("ip", lambda: ".".join(str(draw.randint(1, 255)) for _ in range(4))),
        ("card", lambda: " ".join(digits(4) for _ in range(4))),
        ("phone", lambda: f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}"),
        ("phone", lambda: f"({digits(3)}) {digits(3)}-{digits(4)}"),
        ("secret", lambda: f"AKIA{letters(16, capitals)}"),
        ("secret", lambda: f'"{letters(draw.choice((32, 40, 64)), hexadecimal)}"'),
        ("secret", lambda: letters(draw.choice((32, 40)), hexadecimal)),
        ("secret", lambda: f"sk_{letters(24, alphabet + '0123456789' + capitals)}"),
    ]
    rows = []
    for i in range(n):
        words, labels = [], []
        for _ in range(draw.randint(0, 2) if i % 3 else 0):
            for _ in range(draw.randint(0, 5)):
                words.append(draw.choice(plain if draw.random() < 0.8 else numbers))
                labels.append("other")
            kind, form = draw.choice(forms)
            if kind == "secret" and draw.random() < 0.5:
                words += [draw.choice(["token", "key", "secret"]), "="]
                labels += ["other", "other"]
            parts = (form() + draw.choice(["", "", ".", ","])).split()
            words += parts
            labels += [kind] * len(parts)
        for _ in range(draw.randint(1, 8)):
            words.append(draw.choice(plain if draw.random() < 0.7 else numbers))
            labels.append("other")
        rows.append((" ".join(words), " ".join(labels)))
    return rows


def fit_field(table: list[tuple[str, str]]) -> ChainCrf:
    """Train the random field on lines of words and their labels."""
    (_, _, data, offsets), = text_slices(pa.array([words for words, _ in table], pa.string()), 1 << 40)
    starts, ends, lines = word_ranges(data, offsets)
    labels = np.array([LABELS.index(x) for _, row in table for x in row.split()])
    return ChainCrf.fit(word_shapes(data, starts, ends), FEATURE_SIZES, labels, len(LABELS), lines[:-1], np.diff(lines))


def field_spans(field: ChainCrf, data: np.ndarray, offsets: np.ndarray) -> dict[int, list[tuple[str, int, int]]]:
    """Spans in bytes that the random field finds, by text.

    Lines without a digit, an @ or a word of 20 bytes hold none of the kinds and are passed over.
    """
    starts, ends, word_offsets = word_ranges(data, offsets)
    if not len(starts):
        return {}
    breaks = np.concatenate(([0], np.cumsum(data == 10)))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(word_offsets))
    first = np.flatnonzero(np.concatenate(([True], (np.diff(breaks[starts]) != 0) | (np.diff(text) != 0))))
    lengths = np.diff(np.append(first, len(starts)))
    shapes = word_shapes(data, starts, ends)
    telling = ((shapes[:, 0] & (_DIGIT_BIT | _AT_BIT)) != 0) | (ends - starts >= 20)
    chosen = np.add.reduceat(telling, first) > 0
    if not chosen.any():
        return {}
    labels = field.viterbi(shapes, first[chosen], lengths[chosen])
    line = np.repeat(np.arange(len(first)), lengths)
    spans: dict[int, list[tuple[str, int, int]]] = {}
    last = -2
    for w in np.flatnonzero(labels):
        own = spans.setdefault(int(text[w]), [])
        kind = LABELS[labels[w]]
        if own and last == w - 1 and own[-1][0] == kind and line[w] == line[w - 1] and kind in ("phone", "card"):
            own[-1] = (kind, own[-1][1], int(ends[w]))
        else:
            own.append((kind, int(starts[w]), int(ends[w])))
        last = w
    return spans


@lru_cache(maxsize=1)
def default_field() -> ChainCrf:
    return fit_field(labelled_lines())


_EDGES = "\"'`=.,;:!?()[]{}<>*#%$&|"


def text_spans(texts: pa.Array, field: ChainCrf) -> list[tuple[list[Span], list[Span]]]:
    """For every text: its formal spans, and all spans by start."""
    out = []
    for first, end, data, offsets in text_slices(texts):
        extra = field_spans(field, data, offsets)
        for row in range(end - first):
            text = texts[first + row].as_py() or ""
            formal = formal_spans(text)
            added = []
            taken = [(a, b) for _, a, b in formal]
            for kind, a, b in extra.get(row, ()):
                begin = int(offsets[row])
                # From bytes to code points: count the bytes that begin one.
                a = int(np.count_nonzero((data[begin:a] & 0xC0) != 0x80)), data[a:b].tobytes().decode()
                start, word = a[0], a[1]
                left = len(word) - len(word.lstrip(_EDGES))
                stop = start + len(word.rstrip(_EDGES))
                start += left
                if stop - start >= 7 and not any(x < stop and start < y for x, y in taken):
                    added.append((kind, start, stop))
            order = (*KINDS, "secret")
            out.append((formal, sorted(formal + added, key=lambda s: (s[1], order.index(s[0])))))
    return out


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def find_personal_data(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` (digest of the formal spans) and ``spans``."""
    limit_batches(documents.sparkSession)
    field = documents.sparkSession.sparkContext.broadcast(default_field())
    names = [f"n_{kind}" for kind in KINDS]

    @F.arrow_udf(f"struct<{','.join(f'{n}:bigint' for n in names)},base_sha256:string,spans:string>")
    def find(texts: pa.Array) -> pa.Array:
        found = text_spans(texts, field.value)
        columns = [pa.array([sum(s[0] == kind for s in formal) for formal, _ in found], pa.int64()) for kind in KINDS]
        columns.append(pa.array([sha256(joined(formal).encode()).hexdigest() for formal, _ in found], pa.string()))
        columns.append(pa.array([joined(every) for _, every in found], pa.string()))
        return pa.StructArray.from_arrays(columns, names=[*names, "base_sha256", "spans"])

    added = {name: F.col(f"__found.{name}") for name in [*names, "base_sha256", "spans"]}
    return documents.withColumn("__found", find(F.col(text_col))).withColumns(added).drop("__found")


def mask(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, end = [], 0
    for kind, a, b in spans:
        if a >= end:
            parts += [text[end:a], f"<{kind}>"]
        end = max(end, b)
    return "".join([*parts, text[end:]])


def mask_personal_data(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace personal data in the text column; a null text stays null."""
    limit_batches(documents.sparkSession)
    field = documents.sparkSession.sparkContext.broadcast(default_field())

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        found = text_spans(texts, field.value)
        plain = texts.to_pylist()
        return pa.array([t if t is None else mask(t, every) for t, (_, every) in zip(plain, found, strict=True)], pa.string())

    return documents.withColumn(text_col, masked(F.col(text_col)))
