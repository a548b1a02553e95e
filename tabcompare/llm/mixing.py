"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, its expected number of copies, as close as
possible in relative entropy to one copy each while every source's tokens add
up to its target. The dual of that problem is convex with one multiplier per
source; its solution tilts the rates exponentially, ``rate = exp(multiplier)``.
Newton steps on the dual need only each source's tilted token total. One
distributed aggregate supplies it, and the steps then run for all sources at
once as column expressions.

Rates become whole copies: each document gets the whole part, and a random but
repeatable part of each source (in order of a hash of the key) gets one more
until the target is reached. The few words then missing are filled with the
largest documents that still fit, and last with the one that comes nearest.

A source of any size is cut into hash buckets that are summed first, so no
task sees a whole source. What is kept per source is a few numbers.

Defined results: a null or empty text has size 0 and takes nothing; a null
source is a source of its own; rows repeated with the same key, or without one,
are decided alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabcompare.llm.sqltext import word_count
from tabcompare.workspace import checkpoint_root

#: Buckets per source in which the last extra copies are placed.
BUCKETS = 4096
NEWTON_STEPS = 40
FILL_ROUNDS = 3


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), epochs: float = 1.5, max_copies: int = 2
) -> DataFrame:
    """Token target of every source of ``sizes`` (columns ``source`` and ``size``).

    The sources, by code point with null last, take ``weights`` in turn and share
    ``epochs`` times all tokens. No target exceeds ``max_copies`` times its source;
    what is above is shared among the others by weight.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "utf-8"))
    # The sources that hit their limit are those with the least room per weight.
    by_room = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    shares = (
        sizes.groupBy("source")
        .agg(F.sum("size").cast("long").alias("source_size"))
        .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_copies)))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(epochs)))
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("free", F.col("level") * F.col("weight") < F.col("limit"))
        # All sources after the first one below its limit share the same level.
        .withColumn("level", F.min(F.when(F.col("free"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"])
    )
    return shares.select(
        "source",
        "source_size",
        F.coalesce(F.least(F.col("limit"), F.col("level") * F.col("weight")), F.col("limit")).alias("target"),
    )


def tilt(total: Column, target: Column) -> Column:
    """Rate ``exp(multiplier)`` at which ``total`` tokens become ``target``, by Newton steps on the dual.

    The dual ``total * exp(m) - target * m`` has gradient ``total * exp(m) - target``
    and curvature ``total * exp(m)``. Steps are cut to 1, far from the solution.
    """
    solve = F.aggregate(
        F.sequence(F.lit(1), F.lit(NEWTON_STEPS)),
        F.lit(0.0),
        lambda m, _: m + F.least(F.lit(1.0), F.greatest(F.lit(-1.0), target / (total * F.exp(m)) - 1)),
    )
    return F.when((total > 0) & (target > 0), F.exp(solve)).otherwise(F.lit(0.0))


def copies_by_source(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``copies`` to ``sizes`` (``key``, ``source``, ``size``, and anything else), with ``source_size`` and ``target``."""
    rates = targets.withColumn("rate", tilt(F.col("source_size"), F.col("target")))
    rates = rates.withColumns(
        {
            # A rate this close to a whole number is one, up to rounding of the exponential.
            "whole": F.floor(F.col("rate") + 1e-9).cast("int"),
        }
    ).withColumn(
        "room", F.greatest(F.lit(0), F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))
    )
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    order = F.xxhash64("key")
    placed = sizes.select("key", "source", "size", order.alias("u"), F.pmod(order, F.lit(BUCKETS)).alias("bucket")).where("size > 0")
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        placed.groupBy("source", "bucket").agg(F.sum("size").alias("tokens"))
        .withColumn("filled", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    )
    # The bucket of each source in which its room runs out.
    last = (
        buckets.alias("b").join(rates.alias("r"), F.col("b.source").eqNullSafe(F.col("r.source")))
        .where("filled <= room AND filled + tokens > room")
        .select("b.source", "bucket", (F.col("room") - F.col("filled")).alias("left"))
    )
    inner = Window.partitionBy("p.source").orderBy("u", "key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = (
        placed.alias("p").join(last.alias("l"), F.col("p.source").eqNullSafe(F.col("l.source")) & (F.col("p.bucket") == F.col("l.bucket")))
        .withColumn("sum", F.sum("size").over(inner))
        .groupBy("p.source")
        .agg(
            F.first("l.bucket").alias("cut_bucket"),
            F.max(F.when(F.col("sum") <= F.col("left"), F.struct("u", "key"))).alias("cut"),
            (F.first("left") - F.coalesce(F.max(F.when(F.col("sum") <= F.col("left"), F.col("sum"))), F.lit(0))).alias("left"),
        )
    )
    plan = rates.alias("r").join(cut.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")), "left").select(
        "r.*", "cut_bucket", "cut", F.coalesce("left", F.lit(0)).alias("left"), F.array().cast(f"array<{dict(sizes.dtypes)['key']}>").alias("fills")
    ).checkpoint()

    def extra() -> Column:
        """Whether a row gets one more copy than its source's whole part."""
        in_order = (F.col("bucket") < F.col("cut_bucket")) | (
            (F.col("bucket") == F.col("cut_bucket")) & (F.struct("u", "key") <= F.col("cut"))
        )
        # Without a cut the whole source fits, or nothing was left to place.
        chosen = F.when(F.col("cut_bucket").isNull(), F.col("room") >= F.col("source_size")).otherwise(F.coalesce(in_order, F.lit(False)))
        return (F.col("size") > 0) & (chosen | F.coalesce(F.array_contains("fills", F.col("key")), F.lit(False)))

    joined = lambda rows: rows.alias("d").join(plan.withColumnRenamed("source", "__source").alias("s"), F.col("d.source").eqNullSafe(F.col("__source"))).drop("__source")
    for turn in range(FILL_ROUNDS):
        final = turn == FILL_ROUNDS - 1
        best = (
            joined(placed.where("key IS NOT NULL")).where(~extra() & (F.col("size") <= F.col("left") * (2 if final else 1)))
            .groupBy("source")
            .agg(F.min(F.struct(F.abs(F.col("left") - F.col("size")).alias("gap"), "u", "key", "size")).alias("best"))
            .withColumnRenamed("source", "__source")
        )
        plan = (
            plan.join(best, F.col("source").eqNullSafe(F.col("__source")), "left")
            .withColumn("left", F.col("left") - F.coalesce("best.size", F.lit(0)))
            .withColumn("fills", F.when(F.col("best").isNull(), F.col("fills")).otherwise(F.array_append("fills", F.col("best.key"))))
            .drop("__source", "best")
            .checkpoint()
        )
    rows = sizes.withColumns({"u": order, "bucket": F.pmod(order, F.lit(BUCKETS))})
    return joined(rows).withColumn("copies", F.when(F.col("size") > 0, F.col("whole") + extra().cast("int")).otherwise(F.lit(0))).select(
        *[f"d.{c}" for c in sizes.columns], "source_size", "target", "copies"
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    epochs: float = 1.5,
    max_copies: int = 2,
    key: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Copies of every document: ``key``, ``source``, ``size`` (words), ``source_size``, ``target`` and ``copies``."""
    checkpoint_root(documents.sparkSession)
    # The sizes are read several times and are small beside the texts.
    sizes = documents.select(
        F.col(key).alias("key"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
    ).checkpoint()
    targets = source_targets(sizes, weights, epochs, max_copies).checkpoint()
    return copies_by_source(sizes, targets).withColumnRenamed("key", key)
