"""Jobs without reference SQL, checked by round trip, brute force or held-out accuracy."""

import math
import os

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabcompare.operators import profile
from tabcompare.plans import models, passengers, streams


def test_schema_profile_roles(spark, small_dir):
    roles = {r.column_name: (r.data_type, r.role) for r in passengers.schema_profile(spark, small_dir).collect()}
    assert roles["is_member"] == ("boolean", "numeric")
    assert roles["onboard_credit"] == ("decimal(9,2)", "numeric")
    assert roles["sex"] == ("string", "categorical")
    assert roles["recorded_at"] == ("timestamp_ntz", "unsupported")


def test_random_split_shares_and_completeness(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = passengers.train_test_split(spark, folder).collect()
    kept = spark.read.parquet(os.path.join(folder, "passengers.parquet")).where("survived is not null").count()
    assert len(rows) == kept
    share = sum(r.split == "train" for r in rows) / kept
    assert abs(share - 0.7) <= 3 * math.sqrt(0.21 / kept)


def test_approximate_distinct_counts_close_to_exact(spark, small_dir):
    df = spark.read.parquet(os.path.join(small_dir, "passengers.parquet"))
    approx = {r.column_name: r.approx_distinct for r in passengers.distinct_counts_approx(spark, small_dir).collect()}
    exact = {r.column_name: r.distinct_count for r in profile.distinct_counts(df, df.columns).collect()}
    for name, n in exact.items():
        tolerance = 0.05 if n < 100 else 0.15
        assert abs(approx[name] - n) <= tolerance * n


def _nb_fit(x, y, s, classes):
    n, d = x.shape
    pi, theta = {}, {}
    for c in classes:
        rows = x[y == c]
        pi[c] = math.log((len(rows) + s) / (n + s * len(classes)))
        sums = rows.sum(axis=0)
        theta[c] = np.log((sums + s) / (sums.sum() + s * d))
    return pi, theta


def _weighted_f1(y, p):
    total, score = len(y), 0.0
    for c in set(y):
        tp = np.sum((y == c) & (p == c))
        true_c, pred_c = np.sum(y == c), np.sum(p == c)
        score += true_c / total * (2 * tp / (true_c + pred_c))
    return score


def test_naive_bayes_cross_validation_matches_brute_force(spark, small_dir):
    with models.training_set(spark, small_dir) as ts:
        got = {r.smoothing: r.mean_f1 for r in models.naive_bayes_cross_validation(spark, small_dir).collect()}
        rows = ts.train.select("label", vector_to_array("features").alias("f"), F.col(ts.fold_col).alias("fold")).collect()
        x = np.array([r.f for r in rows])
        y = np.array([r.label for r in rows])
        fold = np.array([r.fold for r in rows])
        for s in models.NAIVE_BAYES_CV_GRID:
            scores = []
            for f in range(4):
                classes = sorted(set(y[fold != f]))
                pi, theta = _nb_fit(x[fold != f], y[fold != f], s, classes)
                score = np.stack([pi[c] + x[fold == f] @ theta[c] for c in classes])
                pred = np.array(classes)[np.argmax(score, axis=0)]
                scores.append(_weighted_f1(y[fold == f], pred))
            assert abs(got[s] - np.mean(scores)) < 1e-9


def test_tuned_logistic_regression_beats_majority(spark, small_dir):
    row = models.logistic_regression(spark, small_dir).first()
    assert row.best_params["maxIter"] in (10.0, 15.0, 20.0)
    with models.training_set(spark, small_dir) as ts:
        counts = [r["count"] for r in ts.test.groupBy("label").count().collect()]
        assert row.accuracy_pct >= 100.0 * max(counts) / sum(counts) + 5
        assert 0 < row.mean_f1 <= 1


def test_streaming_scoring_equals_batch_scoring(spark, small_dir):
    streamed = streams.streaming_scoring(spark, small_dir)
    with models.training_set(spark, small_dir) as ts:
        model = ts.fit("LogisticRegression").model
        table = spark.read.parquet(os.path.join(small_dir, "passengers.parquet"))
        prepared = ts.prepared.feature_model.transform(table).select(
            "passenger_id", "recorded_at", F.col(ts.prepared.output_col).alias("features")
        )
        batch = model.transform(prepared).select("passenger_id", "recorded_at", "prediction")
        assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_preview_is_first_rows_in_order(spark, small_dir):
    got = [tuple(r.features) for r in passengers.preview(spark, small_dir).collect()]
    table = passengers.prepare_training_table(spark, small_dir).toPandas()
    table["key"] = table.features.apply(tuple)
    expected = table.sort_values(["passenger_id", "label", "key"]).head(5)
    assert got == list(expected.key)
