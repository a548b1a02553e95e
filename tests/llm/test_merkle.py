"""The manifest against a plain walk through all trees."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tabcompare.llm import merkle


def h(text):
    return sha256(text.encode()).hexdigest()


def climb(nodes, proofs):
    """Root of a list of (digest, members), adding siblings to every member's proof."""
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 3):
            run = nodes[i : i + 3]
            for k, (_, members) in enumerate(run):
                for m in members:
                    proofs[m] += "".join(d for j, (d, _) in enumerate(run) if j != k)
            above.append((h("".join(d for d, _ in run)), [m for _, members in run for m in members]))
        nodes = above
    return nodes[0]


def expected(rows):
    """Made-up rows of (key, group, text) to their leaf, group root and proof, and the root."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = [h("".join(map(field, row))) for row in rows]
    proofs, groups = [""] * len(rows), {}
    for i in sorted(range(len(rows)), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, leaves[i])):
        groups.setdefault(rows[i][1], []).append((leaves[i], [i]))
    subroots, of = [], {}
    for name in sorted(groups, key=lambda g: (g is not None, (g or "").encode())):
        subroots.append(climb(groups[name], proofs))
        of[name] = subroots[-1][0]
    root = climb(subroots, proofs)[0]
    return sorted((leaves[i], of[rows[i][1]], root, h(proofs[i])) for i in range(len(rows)))


def proved(spark, rows):
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, text string, places string")
    leaf = merkle.leaf_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    return merkle.manifest(table.withColumn("leaf", leaf))


@pytest.mark.parametrize(
    "sizes",
    [{"a": 1}, {"a": 2, None: 1}, {"a": 100, "é": 1, "z": 28, None: 3, "": 9, "b": 10}, {f"g{i}": 1 + i % 4 for i in range(40)}],
)
def test_manifest_matches_plain_walk(spark, sizes):
    # Made-up texts, some missing, empty or with a column named like a result.
    names = [g for g, n in sizes.items() for _ in range(n)]
    rows = [(7 * i % 101 + 101 * (i // 101), g, None if i % 9 == 4 else f"línea {i}\n" * (i % 3)) for i, g in enumerate(names)]
    got = proved(spark, rows).withColumn("fold", merkle.fold(F.col("leaf"), F.col("siblings"), F.col("places")))
    digests = [bytes(b).hex() if isinstance(b, (bytes, bytearray)) else b for r in got.collect() for b in (r.leaf, r.subroot, r.root, h(bytes(r.siblings).hex()))]
    assert sorted(zip(*[iter(digests)] * 4, strict=True)) == expected(rows)
    assert all(r.fold == bytes(r.root).hex() for r in got.select("fold", "root").collect())
    changed = got.select(merkle.fold(merkle.leaf_digest(F.lit("other")), F.col("siblings"), F.col("places")).alias("x"), "root")
    assert all(r.x != bytes(r.root).hex() for r in changed.collect())


def test_repeated_rows_and_missing_keys(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", "z"), (None, None, None), (2, "a", "x")]
    got = [(bytes(r.leaf).hex(), bytes(r.subroot).hex(), bytes(r.root).hex(), h(bytes(r.siblings).hex())) for r in proved(spark, rows).collect()]
    assert sorted(got) == expected(rows)
    assert proved(spark, []).count() == 0
