import pytest

from tabcompare.operators import evaluate


def test_metrics_on_known_pairs(spark):
    pairs = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (2.0, 1.0)]
    df = spark.createDataFrame(pairs, "label double, prediction double")
    acc = evaluate.accuracy(df).first()
    assert (acc.n_test, acc.n_correct, acc.accuracy_pct) == (6, 3, 50.0)
    assert evaluate.weighted_f1(df).first().f1 == pytest.approx(0.466667, abs=1e-6)
    per = {r.label: r for r in evaluate.per_class_f1(df).collect()}
    assert per[2.0].f1 == 0.0 and per[2.0].precision == 0.0
    assert per[1.0].predicted_count == 3 and per[1.0].true_count == 2
    assert sum(r.row_count for r in evaluate.confusion_matrix(df).collect()) == 6


def test_weighted_f1_matches_mllib(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    pairs = [(float(i % 3), float((i * 7) % 3)) for i in range(50)]
    df = spark.createDataFrame(pairs, "label double, prediction double")
    expected = MulticlassClassificationEvaluator(metricName="f1").evaluate(df)
    assert evaluate.weighted_f1(df).first().f1 == pytest.approx(expected, abs=1e-12)


def test_empty_predictions_give_null_accuracy(spark):
    df = spark.createDataFrame([], "label double, prediction double")
    assert evaluate.accuracy(df).first().accuracy_pct is None
