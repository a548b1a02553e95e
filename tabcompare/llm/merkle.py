"""A manifest that proves for every row that a dataset still holds it unchanged.

Every row is hashed into a leaf. The leaves of a group, in the order of their keys, are
hashed in runs of ``ARITY`` neighbours, level by level, until one node is left, the
group's root; the groups' roots, in the order of their names, give the root of all.
A row's proof is the siblings on its way up: together with the row they give the root.

Walking up from every row would take a join for every level. Instead every node first
knows the siblings of its own run, a segment of the way from itself to its parent.
A self-join appends the segment of the node where one ends, so segments double in
length, and a few joins take every leaf to the root, however many rows there are.

Digests are kept as 32 bytes and hashed as lower-case hexadecimal text.

Defined results: missing values count as ``-``, and rows without a key or group come
first; rows repeated with one key are leaves of their own, in the order of their
digests; a group of one row has that row's leaf as its root; an empty table gives an
empty manifest.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabcompare.workspace import work_path

ARITY = 3
#: Levels of the tree above the groups' roots are counted from here.
TOP = 1000
#: Leaves that look up one copy of a node far above them.
SHARE_LEAVES = 2000


def digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def hexadecimal(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and its text, or ``-`` if missing."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Written rows with ``pos`` (from 0 in their group), ``n`` (rows of the group) and ``first`` (a rising number of the group).

    Rows are sorted across the cluster; a group can span many partitions.
    """
    spark = rows.sparkSession
    path = work_path(spark, "numbered")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.repartitionByRange(parts, group, *order).sortWithinPartitions(group, *order).withColumns(
        {"__part": F.spark_partition_id(), "__row": F.monotonically_increasing_id()}
    ).write.parquet(path)
    stored = spark.read.parquet(path)
    # One row for each partition and each of its groups.
    in_group = Window.partitionBy(group)
    starts = (
        stored.groupBy("__part", F.col(group).alias("__group")).agg(F.min("__row").alias("__start"), F.count("*").alias("__rows"))
        .withColumnRenamed("__group", group)
        .select(
            F.col("__part").alias("__p"), F.col(group).alias("__g"), "__start",
            F.coalesce(F.sum("__rows").over(in_group.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"),
            F.sum("__rows").over(in_group).alias("n"), F.min("__start").over(in_group).alias("first"),
        )
    )
    return (
        stored.join(starts, (F.col("__part") == F.col("__p")) & F.col(group).eqNullSafe(F.col("__g")))
        .withColumn("pos", F.col("__before") + F.col("__row") - F.col("__start"))
        .drop("__part", "__row", "__p", "__g", "__start", "__before")
    )


def _node(level: int, tree: Column, pos: Column, size: Column) -> Column:
    """Name of a node, with the number of leaves below it."""
    return F.struct(
        F.lit(level).alias("level"), tree.cast("long").alias("tree"), pos.cast("long").alias("pos"), size.cast("long").alias("size")
    )


def _look_up(lower: DataFrame, at: Column, upper: DataFrame) -> DataFrame:
    """Join the columns of ``upper`` to the rows whose ``at`` names its ``node``.

    A node far up is looked up by very many rows: it is there once for every share of them.
    """
    shares = lambda node: F.ceil(node["size"] / SHARE_LEAVES)
    copies = upper.withColumn("__share", F.explode(F.sequence(F.lit(1), shares(F.col("node"))))).withColumnRenamed("node", "__node")
    own = F.pmod(F.xxhash64("node"), shares(at)) + 1
    return (
        lower.withColumns({"__at": at, "__own": own})
        .join(copies, (F.col("__at") == F.col("__node")) & (F.col("__own") == F.col("__share")), "left")
        .drop("__at", "__own", "__node", "__share")
    )


def _climb(leaves: DataFrame, first_level: int, path: str) -> tuple[list[DataFrame], DataFrame]:
    """Hash trees from the bottom: the nodes of every level with their run's siblings, and the trees' roots.

    ``leaves`` has ``tree``, ``pos``, ``n`` (leaves of the tree), ``size`` (rows below the leaf), ``digest`` and ``own``,
    which stays with it. Returns one table for each level, and the roots with ``tree``, ``size`` and ``digest``.
    """
    spark = leaves.sparkSession
    roots = [leaves.where("n = 1").select("tree", "size", "digest")]
    most = leaves.agg(F.max("n")).head()[0] or 0
    levels, nodes, level = [], leaves.where("n > 1"), first_level
    while most > 1:
        runs = nodes.groupBy("tree", F.floor(F.col("pos") / ARITY).alias("parent"), F.ceil(F.col("n") / ARITY).alias("n")).agg(
            F.sum("size").alias("size"), F.collect_list(F.struct("pos", "size", "digest", "own")).alias("run")
        )
        runs = runs.withColumn("run", F.array_sort("run", lambda a, b: (a["pos"] - b["pos"]).cast("int")))
        runs.write.parquet(f"{path}/{level}")
        runs = spark.read.parquet(f"{path}/{level}")
        # The root of a group is a leaf of the tree above, where it goes by the group.
        beyond = _node(TOP, F.lit(0), F.col("tree"), F.col("size")) if first_level < TOP else F.lit(None)
        sibling = lambda k: F.when(F.col("i") != k, F.get("digests", F.lit(k)))
        levels.append(
            runs.select("tree", "parent", "n", "size", F.col("run.digest").alias("digests"), F.posexplode("run").alias("i", "leaf")).select(
                _node(level, F.col("tree"), F.col("leaf.pos"), F.col("leaf.size")).alias("node"),
                F.when(F.col("n") == 1, beyond).otherwise(_node(level + 1, F.col("tree"), F.col("parent"), F.col("size"))).alias("up"),
                F.concat(*[F.coalesce(sibling(k), F.lit(b"")) for k in range(ARITY)]).alias("siblings"),
                F.concat(F.col("i").cast("string"), (F.size("digests") - 1 - F.col("i")).cast("string")).alias("places"),
                F.col("leaf.digest").alias("digest"), F.col("leaf.own").alias("own"),
            )
        )
        above = runs.select(
            "tree", F.col("parent").alias("pos"), "n", "size",
            digest(F.array_join(F.transform("run.digest", hexadecimal), "")).alias("digest"), F.lit(None).cast("int").alias("own"),
        )
        roots.append(above.where("n = 1").select("tree", "size", "digest"))
        nodes, most, level = above.where("n > 1"), ceil(most / ARITY), level + 1
    return levels, reduce(DataFrame.unionByName, roots)


def _extend(lower: DataFrame, upper: DataFrame) -> DataFrame:
    """Append to the segments of ``lower`` those of the nodes at which they end."""
    more = upper.select("node", F.col("up").alias("__up"), F.col("siblings").alias("__siblings"), F.col("places").alias("__places"))
    return _look_up(lower, F.col("up"), more).withColumns(
        {
            "up": F.col("__up"),
            "siblings": F.concat("siblings", F.coalesce("__siblings", F.lit(b""))),
            "places": F.concat("places", F.coalesce("__places", F.lit(""))),
        }
    ).drop("__up", "__siblings", "__places")


def fold(leaf: Column, siblings: Column, places: Column) -> Column:
    """The root, in hexadecimal, that a leaf and the siblings of its proof give.

    ``places`` has two digits for each level: the siblings before and behind the node.
    """
    start = F.struct(hexadecimal(leaf).alias("digest"), F.lit(1).alias("at"))

    def step(state: Column, level: Column) -> Column:
        before, behind = (F.substring(places, 2 * level + k, F.lit(1)).cast("int") for k in (1, 2))
        middle = state["at"] + 32 * before
        left = hexadecimal(F.substring(siblings, state["at"], 32 * before))
        right = hexadecimal(F.substring(siblings, middle, 32 * behind))
        return F.struct(F.sha2(F.concat(left, state["digest"], right), 256).alias("digest"), (middle + 32 * behind).alias("at"))

    levels = F.slice(F.sequence(F.lit(0), F.length(places)), F.lit(1), F.floor(F.length(places) / 2).cast("int"))
    return F.aggregate(levels, start, step, lambda state: state["digest"])


def manifest(rows: DataFrame, key: str = "doc_id", group: str = "source", leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root``, ``siblings`` and ``places`` to every row of a table with leaf digests.

    ``siblings`` has the digests of the proof in a row; ``fold`` takes a leaf with them to the
    root. A column named like one of the results is replaced.
    """
    spark = rows.sparkSession
    path = work_path(spark, "manifest")
    kept = [c for c in rows.columns if c not in ("subroot", "root", "siblings", "places")]
    leaves = numbered(
        rows.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col(leaf).alias("digest"), F.struct(*kept).alias("row")),
        "group", ["key", "digest"],
    ).select(
        F.col("first").alias("tree"), "pos", "n", F.lit(1).cast("long").alias("size"), "digest", F.struct("row", "n").alias("own")
    )
    levels, subroots = _climb(leaves, 0, path)
    tops = numbered(subroots.withColumn("all", F.lit(0)), "all", ["tree"]).select(
        F.lit(0).cast("long").alias("tree"), "pos", "n", "size", "digest", F.col("tree").alias("own")
    )
    top_levels, roots = _climb(tops, TOP, path)
    root = roots.select("digest").head()

    nothing = {"siblings": F.lit(b""), "places": F.lit("")}
    group_node = lambda tree, size: _node(TOP, F.lit(0), tree, size)
    lone = leaves.where("n = 1").select(
        _node(0, F.col("tree"), F.col("pos"), F.col("size")).alias("node"), group_node(F.col("tree"), F.col("n")).alias("up"),
        "digest", "own",
    ).withColumns(nothing)
    ways = levels[0].unionByName(lone) if levels else lone
    # Leaves of the upper tree go by their group, not by their place.
    upper = [x.drop("own", "digest") for x in levels[1:]]
    if top_levels:
        by_group = top_levels[0].withColumn("node", group_node(F.col("own"), F.col("node.size")))
        upper += [x.drop("own", "digest") for x in (by_group, *top_levels[1:])]
    if upper:
        segments, distance = reduce(DataFrame.unionByName, upper), 1
        while True:
            # Of the lower nodes only those are asked for at which a segment of the leaves ends.
            ends = f"node.level >= {TOP} OR node.level % {2 * distance} = {distance}"
            ways = _extend(ways, segments.where(ends))
            distance *= 2
            if distance >= len(levels) + len(top_levels):
                break
            longer = _extend(segments.where(f"node.level >= {TOP} OR node.level % {distance} = 0"), segments.where(ends))
            longer.write.parquet(f"{path}/segments-{distance}")
            segments = spark.read.parquet(f"{path}/segments-{distance}")
    groups = subroots.select(group_node(F.col("tree"), F.col("size")).alias("node"), F.col("digest").alias("subroot"))
    return _look_up(ways, group_node(F.col("node.tree"), F.col("own.n")), groups).select(
        "own.row.*", "subroot", F.lit(bytes(root[0]) if root else None).cast("binary").alias("root"), "siblings", "places"
    )
