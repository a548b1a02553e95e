"""Exact top-k inner products by a dual-tree search over cover trees.

Candidates and queries are dealt into packs of bounded size, and a cover tree is
built over each. Every pack of queries meets every pack of candidates in a task
of its own: pairs of tree nodes are visited best first, and a pair is pruned when
no vector below it can beat the worst k-th score of the queries below it. The
bound follows from the nodes' covering radii:

    q.r <= qc.rc + radius_q * |rc| + radius_r * |qc| + radius_q * radius_r

Each pack returns its k best per query, and these few are ranked at the end.

Vectors are scaled and rounded down to integers first, so scores are exact and
ties are real; they go to the smaller id. Defined results: vectors that are null
or hold a component that is null or not finite once scaled take no part; vectors
meet only vectors of their own length; with fewer than k candidates all are
returned; an id given several times counts once, with its smallest vector; a
score outside 64 bits becomes the nearest one inside; an empty table gives an
empty result.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabcompare.workspace import checkpoint_root

PACK_CANDIDATES = 8192
PACK_QUERIES = 1024
LEAF_POINTS = 48
#: Largest score, and the place of a match not yet found.
MOST = 2**63 - 2
NONE = -(2**63 - 1)


@dataclass
class Node:
    """A ball around ``center`` that covers ``points``, split into smaller balls."""

    center: np.ndarray
    radius: float
    points: np.ndarray
    children: list[Node]


def cover_tree(vectors: np.ndarray, points: np.ndarray | None = None) -> Node:
    """Each node's children are centers more than half its radius apart that together cover it."""
    points = np.arange(len(vectors)) if points is None else points
    own = vectors[points]
    center = own[np.argmin(((own - own.mean(axis=0)) ** 2).sum(axis=1))]
    away = np.sqrt(((own - center) ** 2).sum(axis=1))
    radius = float(away.max())
    node = Node(center, radius, points, [])
    if len(points) <= LEAF_POINTS or radius == 0 or not np.isfinite(radius):
        return node
    # The farthest point becomes the next center until every point is near one.
    nearest, owner, k = away, np.zeros(len(points), np.int64), 0
    while nearest.max() > radius / 2 and k < len(points) // LEAF_POINTS + 1:
        k += 1
        to_new = np.sqrt(((own - own[nearest.argmax()]) ** 2).sum(axis=1))
        closer = to_new < nearest
        owner[closer], nearest = k, np.minimum(nearest, to_new)
    node.children = [cover_tree(vectors, points[owner == c]) for c in np.unique(owner)]
    return node


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``, which hold whole numbers."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a @ b.T).astype(np.int64)
    if largest < 2**62:
        return a.astype(np.int64) @ b.astype(np.int64).T
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, -MOST, MOST).astype(np.int64)


def best_products(
    queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best candidates of every query, ties to smaller ids; unused places have id -1.

    A query's own id is no candidate.
    """
    scores = np.full((len(queries), k), NONE)
    found = np.full((len(queries), k), -1, np.int64)
    if not len(queries) or not len(candidates):
        return scores, found

    def bound(q: Node, r: Node) -> float:
        reach = q.radius * np.linalg.norm(r.center) + r.radius * np.linalg.norm(q.center) + q.radius * r.radius
        size = (np.linalg.norm(q.center) + q.radius) * (np.linalg.norm(r.center) + r.radius)
        # Room for rounding, which grows with the vectors.
        return float(q.center @ r.center + reach + 1e-12 * size) + 1e-6

    roots = cover_tree(queries), cover_tree(candidates)
    heap, turn = [(-bound(*roots), 0, *roots)], 0
    while heap:
        limit, _, q, r = heapq.heappop(heap)
        # An equal score may still win by a smaller id.
        if -limit < scores[q.points, -1].min():
            continue
        if q.children and (q.radius >= r.radius or not r.children):
            pairs = [(child, r) for child in q.children]
        elif r.children:
            pairs = [(q, child) for child in r.children]
        else:
            block = products(queries[q.points], candidates[r.points])
            block[query_ids[q.points][:, None] == ids[r.points]] = NONE
            every = np.hstack([scores[q.points], block])
            names = np.hstack([found[q.points], np.broadcast_to(ids[r.points], block.shape)])
            order = np.lexsort((names, -every), axis=1)[:, :k]
            scores[q.points] = np.take_along_axis(every, order, axis=1)
            found[q.points] = np.where(scores[q.points] == NONE, -1, np.take_along_axis(names, order, axis=1))
            continue
        for a, b in pairs:
            turn += 1
            heapq.heappush(heap, (-bound(a, b), turn, a, b))
    return scores, found


def _matrix(pack: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    values = pack.values
    ids = values.field("id").to_numpy()
    vectors = values.field("v").flatten().to_numpy().reshape(len(ids), -1)
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.unique(ids[order], return_index=True)[1]]
        return vectors[order], ids[order]
    return vectors, ids


def top_products(
    vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector_col: str = "embedding", scale: int = 256
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``key`` and ``score`` of the best matches of every query row."""
    checkpoint_root(vectors.sparkSession)
    scaled = lambda x: x.cast("double") * scale
    # From 2**53 on every double is a whole number, and may be too large for an integer type.
    whole = lambda x: F.when(F.abs(x) < 2.0**53, F.floor(x).cast("double")).otherwise(x)
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(scaled(x)) < float("inf")))
    rows = (
        vectors.where(F.col(vector_col).isNotNull() & usable & F.col(key).isNotNull())
        .select(
            F.col(key).cast("long").alias("id"),
            F.transform(vector_col, lambda x: whole(scaled(x))).alias("v"),
            is_query.alias("query"),
        )
        .withColumn("width", F.size("v"))
    )
    counts = rows.groupBy("width").agg(
        F.ceil(F.count("*") / PACK_CANDIDATES).alias("packs"), F.ceil(F.count_if("query") / PACK_QUERIES).alias("query_packs")
    )
    sized = rows.join(F.broadcast(counts), "width")

    def packed(part: DataFrame, packs: str) -> DataFrame:
        pack = F.pmod(F.xxhash64("id"), F.col(packs))
        return part.groupBy("width", pack.alias("pack")).agg(F.first("packs").alias("packs"), F.collect_list(F.struct("id", "v")).alias("rows"))

    candidates = packed(sized, "packs").select("width", "pack", F.col("rows").alias("candidates"))
    queries = packed(sized.where("query"), "query_packs").select(
        "width", F.col("rows").alias("queries"), F.explode(F.sequence(F.lit(0), F.col("packs") - 1)).alias("pack")
    )

    @F.arrow_udf("array<struct<query_id:bigint,id:bigint,score:bigint>>")
    def search(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right, strict=True):
            (queries, query_ids), (candidates, ids) = _matrix(a), _matrix(b)
            scores, found = best_products(queries, query_ids, candidates, ids, k)
            out.append(
                [
                    {"query_id": int(query_ids[i]), "id": int(found[i, j]), "score": int(scores[i, j])}
                    for i, j in zip(*np.nonzero(scores != NONE), strict=True)
                ]
            )
        return pa.array(out, pa.list_(pa.struct([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])))

    # Merged, as Spark would take the repeated packs of queries for a small table and broadcast them.
    best = queries.hint("merge").join(candidates, ["width", "pack"]).select(F.explode(search("queries", "candidates")).alias("m")).select("m.*")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score"
    )
