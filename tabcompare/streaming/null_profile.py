"""A running null profile of a table whose rows arrive as files.

The per-column null counts and the row count are a streaming aggregate held in
checkpointed state (a single row, however many rows arrive). Every row counts,
late ones included, so no watermark is used. Each micro-batch writes the
current totals to a folder named by its batch id, which makes a replayed
batch rewrite the same folder; the latest folder is the current profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcompare.functions.columns import qcol


def null_counts(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: ``__rows`` and one null count per column (``n<i>``)."""
    return stream.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(qcol(c).isNull()).alias(f"n{i}") for i, c in enumerate(stream.columns)],
    )


def start_null_profile(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    output: str,
    checkpoint: str,
    files_per_batch: int = 1,
    glob: str | None = None,
):
    """Start counting nulls of Parquet files arriving at ``source``.

    Processes what is available, then stops; run it again to take new files.
    Returns the streaming query.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        stream = stream.option("pathGlobFilter", glob)
    stream = stream.parquet(source)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id:012d}")

    return (
        null_counts(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def read_null_profile(spark: SparkSession, output: str, columns: list[str]) -> DataFrame:
    """The latest totals as ``(column_name, null_count, null_percent)`` for columns with nulls."""
    totals = spark.read.parquet(output)
    latest = totals.agg(F.max("batch").alias("batch"))
    current = totals.join(latest, "batch")
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
        for i, c in enumerate(columns)
    ]
    return (
        current.select("__rows", F.inline(F.array(*structs)))
        .where(F.col("null_count") > 0)
        .select(
            "column_name",
            F.col("null_count").cast("bigint").alias("null_count"),
            (F.lit(100.0) * F.col("null_count") / F.col("__rows")).alias("null_percent"),
        )
    )
