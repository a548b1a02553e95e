"""Scoring hold-out rows: predictions, accuracy, weighted F1 and per-class figures.

Every metric is an aggregate over (label, prediction) pairs: the pairs are
counted once (a tiny table of at most K² rows for K classes) and the figures
are derived from those counts, so they are exact and never move rows to the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcompare.functions.scores import percent
from tabcompare.operators.classifiers import FittedClassifier


def predict(fitted: FittedClassifier, df: DataFrame) -> DataFrame:
    """Score rows with the fitted model; adds ``prediction`` (a label index)."""
    return fitted.model.transform(df)


def accuracy(predictions: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """``(n_test, n_correct, accuracy_pct)`` with accuracy = 100 × correct / rows, null if no rows."""
    agg = predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col(label_col) == F.col(prediction_col)).alias("n_correct"),
    )
    return agg.select(
        F.col("n_test").cast("bigint"),
        F.col("n_correct").cast("bigint"),
        percent(F.col("n_correct"), F.col("n_test")).alias("accuracy_pct"),
    )


def accuracy_pct(predictions: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> float | None:
    """Hold-out accuracy in percent, as a Python number (one aggregate)."""
    return accuracy(predictions, label_col, prediction_col).first()["accuracy_pct"]


def confusion_matrix(predictions: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs: ``(label, prediction, row_count)``."""
    return predictions.groupBy(
        F.col(label_col).alias("label"), F.col(prediction_col).alias("prediction")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def per_class_f1(predictions: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Per class seen as a label or a prediction: counts, precision, recall and F1."""
    conf = confusion_matrix(predictions, label_col, prediction_col)
    truth = conf.groupBy(F.col("label").alias("class")).agg(
        F.sum("row_count").alias("true_count"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("row_count")).otherwise(0)).alias("tp"),
    )
    predicted = conf.groupBy(F.col("prediction").alias("class")).agg(
        F.sum("row_count").alias("predicted_count")
    )
    joined = truth.join(predicted, "class", "full_outer").select(
        F.col("class").alias("label"),
        F.coalesce("true_count", F.lit(0)).cast("bigint").alias("true_count"),
        F.coalesce("predicted_count", F.lit(0)).cast("bigint").alias("predicted_count"),
        F.coalesce("tp", F.lit(0)).cast("double").alias("tp"),
    )
    tp, t, p = F.col("tp"), F.col("true_count"), F.col("predicted_count")
    return joined.select(
        "label",
        "true_count",
        "predicted_count",
        F.when(p > 0, tp / p).otherwise(0.0).alias("precision"),
        F.when(t > 0, tp / t).otherwise(0.0).alias("recall"),
        F.when(t + p > 0, 2 * tp / (t + p)).otherwise(0.0).alias("f1"),
    )


def weighted_f1(predictions: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """``(f1)``: per-class F1 weighted by each true class's share of the rows.

    Classes that occur only as predictions add nothing.
    """
    per_class = per_class_f1(predictions, label_col, prediction_col)
    return per_class.agg(
        (F.sum(F.col("true_count") * F.col("f1")) / F.sum("true_count")).alias("f1")
    )
