"""Train/test splits and cross-validation folds.

A seeded random split draws one number per row, so every row lands in exactly
one split; it is repeatable for the same input partitioning. A keyed hash split
depends only on the key's text, so it is repeatable on any cluster and keeps
copies of a key together. Folds use the same hash with a different salt, so a
row's fold is independent of its split bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabcompare.functions.columns import qcol
from tabcompare.functions.hashing import md5_bucket

TRAIN = "train"
TEST = "test"


def random_split(
    df: DataFrame,
    weights: Sequence[float] = (0.7, 0.3),
    seed: int = 42,
    split_col: str = "split",
) -> DataFrame:
    """Add ``split_col``: 'train' with probability weights[0] / sum(weights), else 'test'."""
    total = float(sum(weights))
    return df.withColumn(
        split_col, F.when(F.rand(seed) < F.lit(weights[0] / total), TRAIN).otherwise(TEST)
    )


def hash_split(
    df: DataFrame,
    key: str,
    train_percent: int = 70,
    salt: str = "42",
    buckets: int = 100,
    split_col: str = "split",
    bucket_col: str | None = "bucket",
) -> DataFrame:
    """Add the key's hash bucket and ``split_col``: 'train' if bucket < ``train_percent``."""
    bucket = md5_bucket(qcol(key), salt, buckets)
    out = df.withColumn(bucket_col or "__bucket", bucket).withColumn(
        split_col,
        F.when(F.col(bucket_col or "__bucket") < train_percent, TRAIN).otherwise(TEST),
    )
    return out if bucket_col else out.drop("__bucket")


def fold_assignment(
    df: DataFrame, key: str, folds: int = 4, salt: str = "7", fold_col: str = "fold"
) -> DataFrame:
    """Add ``fold_col`` in [0, folds): the key's hash bucket under its own salt."""
    return df.withColumn(fold_col, md5_bucket(qcol(key), salt, folds))


def split_summary(df: DataFrame, label: str, split_col: str = "split") -> DataFrame:
    """Rows per split and label value: ``(split, <label>, row_count)``; null labels left out."""
    return (
        df.where(qcol(label).isNotNull())
        .groupBy(split_col, label)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Count and share of each non-null label value, and which value is the majority
    (the smaller value on a tie): ``(<label>, row_count, share, is_majority)``."""
    counts = df.where(qcol(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))
    # One row per label value: the window below sees a small table.
    w = F.row_number().over(Window.orderBy(F.col("row_count").desc(), qcol(label).asc()))
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.select(
        qcol(label),
        F.col("row_count").cast("bigint").alias("row_count"),
        (F.col("row_count") / total).alias("share"),
        (w == 1).alias("is_majority"),
    )


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by``, the first in that order (repeatable).

    A top-n sort keeps only ``n`` rows per task before the final merge.
    """
    if order_by:
        return df.orderBy(*[qcol(c) for c in order_by]).limit(n)
    return df.limit(n)
