"""Score rows as they arrive with a fitted preparation and classifier.

The fitted preparation (a ``PipelineModel``) and model are saved once and
loaded by the stream, so every arriving row, labelled or not, late or
repeated, is prepared with the same state as batch rows: unseen categories get
the extra index and scaled values are clamped to [0, 1]. Scored rows go to a
file sink whose checkpoint makes each input file count exactly once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcompare.functions.columns import qcol


def save_fitted(feature_model: PipelineModel, model, path: str) -> None:
    """Save the fitted preparation and classifier under ``path``."""
    feature_model.save(f"{path}/preparation")
    model.save(f"{path}/model")


def start_scoring(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    fitted_path: str,
    model_class,
    features_col: str,
    keep: list[str],
    output: str,
    checkpoint: str,
    files_per_batch: int = 1,
    glob: str | None = None,
):
    """Start scoring Parquet files arriving at ``source``; returns the streaming query.

    ``features_col`` is the preparation's output vector column; ``keep``
    columns are written beside the prediction.
    """
    preparation = PipelineModel.load(f"{fitted_path}/preparation")
    model = model_class.load(f"{fitted_path}/model")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        stream = stream.option("pathGlobFilter", glob)
    stream = stream.parquet(source)
    prepared = preparation.transform(stream).select(
        *[qcol(k) for k in keep], F.col(features_col).alias(model.getFeaturesCol())
    )
    scored = model.transform(prepared).select(*[qcol(k) for k in keep], "prediction")
    return (
        scored.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
        .trigger(availableNow=True)
        .start()
    )
