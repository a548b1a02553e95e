"""Running totals in a global order without gathering a group into one task.

A window partitioned by a group sorts the whole group in one task. Here rows
are range-partitioned on (group, order) instead, so a group may span many
partitions: each partition computes running totals locally, and a small table
of per-partition totals (one row per partition and group) supplies the offset
to add. The partitioned rows are checkpointed first so that both uses see the
same partition numbers even if executors are lost and work is redone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabcompare.workspace import checkpoint_root

_PART = "__range_part"
_LOCAL = "__local_total"
_PART_TOTAL = "__part_total"
_OFFSET = "__offset"


def ordered_running_total(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    weight: Column,
    out_col: str = "running_total",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the sum of ``weight`` over rows of the same group up to and
    including this one, in ``order_cols`` order. Rows must be distinct in
    (group, order), as in a table of distinct values with their counts.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = [F.col(g) for g in group_cols]
    ranged = (
        df.withColumn("__weight", weight)
        .repartitionByRange(num_partitions, *groups, *order_cols)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = ranged.withColumn(
        _LOCAL,
        F.sum("__weight").over(
            Window.partitionBy(_PART, *group_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    # One row per partition and group: bounded by partitions × groups.
    offsets = (
        ranged.groupBy(*group_cols, _PART)
        .agg(F.sum("__weight").alias(_PART_TOTAL))
        .withColumn(
            _OFFSET,
            F.coalesce(
                F.sum(_PART_TOTAL).over(
                    Window.partitionBy(*group_cols)
                    .orderBy(_PART)
                    .rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .drop(_PART_TOTAL)
    )
    return (
        local.join(F.broadcast(offsets), [*group_cols, _PART])
        .withColumn(out_col, F.col(_OFFSET) + F.col(_LOCAL))
        .drop(_PART, _LOCAL, _OFFSET, "__weight")
    )
