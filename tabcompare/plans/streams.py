"""Streaming jobs over the passenger tables, run to completion on what has arrived.

Outputs and checkpoints live in fresh folders under the session's checkpoint
root, so each call is one run; a caller that wants to resume passes the same
folders to the functions in :mod:`tabcompare.streaming`.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcompare.plans.exports import EXPORT_SCHEMA
from tabcompare.plans.models import training_set
from tabcompare.plans.passengers import KEY, passengers
from tabcompare.sources.tables import read_table
from tabcompare.streaming.csv_ingest import start_csv_ingest
from tabcompare.streaming.null_profile import read_null_profile, start_null_profile
from tabcompare.streaming.scoring import save_fitted, start_scoring
from tabcompare.workspace import work_path


def _arriving(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str]:
    """Folder to stream a table from, and the pattern of its file names there.

    A table is either one file in the tables folder or a folder of part files.
    """
    file_name = f"{name}.parquet"
    files = read_table(spark, base_dir, name).inputFiles()
    if files and not files[0].endswith(f"/{file_name}"):
        return f"{base_dir.rstrip('/')}/{file_name}", "*.parquet"
    return base_dir, file_name


def streaming_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """A running null profile of passengers as its rows arrive."""
    schema = passengers(spark, base_dir).schema
    root = work_path(spark, "stream-null-profile")
    source, files = _arriving(spark, base_dir, "passengers")
    query = start_null_profile(spark, source, schema, f"{root}/out", f"{root}/checkpoint", glob=files)
    query.awaitTermination()
    return read_null_profile(spark, f"{root}/out", schema.names)


def streaming_csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV export lines ingested into a typed table; malformed lines quarantined."""
    line_schema = read_table(spark, base_dir, "manifest_lines").schema
    root = work_path(spark, "stream-csv-ingest")
    source, files = _arriving(spark, base_dir, "manifest_lines")
    queries = start_csv_ingest(
        spark,
        source,
        line_schema,
        EXPORT_SCHEMA,
        f"{root}/rows",
        f"{root}/quarantine",
        f"{root}/checkpoint",
        glob=files,
    )
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(f"{root}/rows").select(
        F.col("file_id"), F.col("line_no"), *[F.col(f.name) for f in EXPORT_SCHEMA.fields]
    )


def streaming_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passenger rows scored as they arrive with the batch-fitted preparation and
    tuned logistic regression."""
    root = work_path(spark, "stream-scoring")
    with training_set(spark, base_dir) as ts:
        save_fitted(ts.prepared.feature_model, ts.fit("LogisticRegression").model, f"{root}/fitted")
    schema = passengers(spark, base_dir).schema
    source, files = _arriving(spark, base_dir, "passengers")
    query = start_scoring(
        spark,
        source,
        schema,
        f"{root}/fitted",
        LogisticRegressionModel,
        ts.prepared.output_col,
        [KEY, "recorded_at"],
        f"{root}/out",
        f"{root}/checkpoint",
        glob=files,
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/out")
