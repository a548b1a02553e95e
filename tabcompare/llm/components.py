"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcompare.workspace import checkpoint_root


#: Edges in one partition; few edges in many partitions are mostly small files.
PARTITION_EDGES = 200_000


def _to_smallest(directed: DataFrame, larger_only: bool, parts: int) -> DataFrame:
    """Link the neighbours ``v`` of every ``u`` to the smallest of them and ``u`` itself."""
    smallest = directed.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
    linked = directed.join(smallest, "u")
    if larger_only:
        linked = linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        linked = linked.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
    return linked.where("u > v").distinct().coalesce(parts)


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Smallest member of the component of every node that has an edge.

    ``edges`` has columns ``a`` and ``b`` of one orderable type, in any direction;
    repeats, loops and nulls do no harm. Returns ``id`` and ``component_id``.

    Each round links all larger neighbours of a node to its smallest one, then all
    smaller ones, until every component is a star around its smallest member. That
    takes rounds in the order of the logarithm of a component's width, and a node
    with very many neighbours is a group of an aggregate, not one task's list.
    """
    checkpoint_root(edges.sparkSession)
    stars = (
        edges.where("a != b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    parts = stars.count() // PARTITION_EDGES + 1
    stars = stars.coalesce(parts)
    state = None
    for _ in range(max_rounds):
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        stars = _to_smallest(_to_smallest(both, True, parts), False, parts).checkpoint()
        new = stars.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("u", "v"), F.lit(1 << 40)))).head()
        if new == state:
            break
        state = new
    else:
        raise RuntimeError(f"components still changed after {max_rounds} rounds")
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
        stars.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    )
