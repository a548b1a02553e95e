"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

from tabcompare.llm import spelling


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    i = next((i for i in range(len(short)) if short[i] != long[i]), len(short))
    return short[i + (len(a) == len(b)) :] == long[i + 1 :]


def expected(texts):
    words = Counter(
        re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t)
    )
    words = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    out = {}
    for w, n in words.items():
        others = sorted((-words[o], o) for o in words if near(w, o))
        form = others[0] if others and -others[0][0] >= 10 * n else None
        out[w] = (n, len(others), form and form[1], form and -form[0])
    def root(w):
        return root(out[w][2]) if out[w][2] else w
    return sorted((w, *v, root(w)) for w, v in out.items())


def rows(df):
    return sorted(tuple(r) for r in df.select("word", "n", "n_near", "form", "form_n", "root").collect())


def test_acceptor_pairs_match_brute_force():
    draw = random.Random(4)
    for size in (1, 2, 5, 60, 300):
        words = sorted({"".join(draw.choices("abé", k=draw.randint(0, 6))) for _ in range(size)})
        pairs = {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if i < j and near(a, b)}
        assert spelling.Acceptor(words).near_pairs() == pairs


def test_variants_match_brute_force(spark):
    # Made-up texts: few letters make many near words; frequencies differ by powers of ten.
    draw = random.Random(5)
    words = ["".join(draw.choices("abÀé", k=draw.choice([6, 7, 7, 8, 8, 9, 12]))) for _ in range(250)]
    words += ["aaaaaaaa", "aaaaaaab", "Aaaaaaaa", "z" * 4000, "z" * 4001, "naïveté×"]
    texts = [None, "", "1234 ,", *(f"{w} {w}, {w}-" * draw.choice([1, 3, 40]) for w in words), "aaaaaaa " * 3000]
    table = spark.createDataFrame([(None, t) for t in texts], "word long, text string")
    assert rows(spelling.spelling_variants(table)) == expected(texts)
    assert spelling.spelling_variants(table.limit(0)).count() == 0
