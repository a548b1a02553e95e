"""Ingest CSV export lines as they arrive into a typed table, quarantining bad lines.

Lines are parsed with a fixed schema given up front (no inference on a
stream). Record lines whose field count differs from the header's go to a
quarantine table instead. Both outputs are file sinks with their own
checkpoints, which commit each micro-batch exactly once: a stopped job that is
started again continues after the last committed input file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcompare.sources.csv import csv_field_count, parse_csv_lines, strip_line_end


def record_lines(lines: DataFrame, text_col: str = "line", line_no_col: str = "line_no") -> DataFrame:
    """Lines that hold records: not the header line, not empty."""
    return lines.where((F.col(line_no_col) > 1) & (strip_line_end(F.col(text_col)) != ""))


def well_formed(lines: DataFrame, n_fields: int, text_col: str = "line") -> DataFrame:
    return lines.where(csv_field_count(F.col(text_col)) == n_fields)


def malformed(lines: DataFrame, n_fields: int, text_col: str = "line") -> DataFrame:
    return lines.withColumn("n_fields", csv_field_count(F.col(text_col)).cast("int")).where(
        F.col("n_fields") != n_fields
    )


def start_csv_ingest(
    spark: SparkSession,
    source: str,
    line_schema: T.StructType,
    record_schema: T.StructType,
    output: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int = 1,
    glob: str | None = None,
):
    """Start ingesting line files from ``source``; returns (rows query, quarantine query).

    Processes what is available, then stops; run it again to take new files.
    """
    n_fields = len(record_schema.fields)
    stream = spark.readStream.schema(line_schema).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        stream = stream.option("pathGlobFilter", glob)
    stream = stream.parquet(source)
    records = record_lines(stream)
    parsed = parse_csv_lines(well_formed(records, n_fields), schema=record_schema, keep_position=True)
    bad = malformed(records, n_fields).select("file_id", "line_no", "n_fields", "line")
    rows_query = (
        parsed.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/rows")
        .option("path", output)
        .trigger(availableNow=True)
        .start()
    )
    bad_query = (
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .option("path", quarantine)
        .trigger(availableNow=True)
        .start()
    )
    return rows_query, bad_query
