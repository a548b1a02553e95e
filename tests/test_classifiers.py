import math
import random

import numpy as np
import pytest

from tabcompare.operators import classifiers, compare
from tabcompare.operators.classifiers import NotEligible, perceptron_weight_count, tune


def planted(spark, n=600, classes=2, seed=5):
    # Made-up rows with a planted label: the label follows x, with a little noise.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        x = rng.uniform(0, 100)
        label = int(x // (100 / classes))
        if rng.random() < 0.05:
            label = rng.randrange(classes)
        rows.append((i, x, rng.uniform(0, 1), "abc"[i % 3], f"c{label}"))
    return spark.createDataFrame(rows, "id long, x double, noise double, tag string, target string")


@pytest.fixture(scope="module")
def binary_set(spark):
    ts = compare.build_training_set(planted(spark), "target", ["x", "noise", "tag"], key="id")
    yield ts
    ts.close()


def test_unknown_names_rejected_before_any_fit():
    with pytest.raises(ValueError):
        compare.parse_algorithms([{"name": "LogisticRegression"}, {"name": " NaiveBayes"}])
    assert compare.parse_algorithms([{"name": None}, "DecisionTreeClassifier", "DecisionTreeClassifier"]) == [
        (2, "DecisionTreeClassifier"),
        (3, "DecisionTreeClassifier"),
    ]


def test_tuned_models_beat_majority_and_pick_from_grid(binary_set):
    for name in ["LogisticRegression", "DecisionTreeClassifier", "NaiveBayes"]:
        fitted = binary_set.fit(name, folds=3)
        grid = classifiers.DEFAULT_GRIDS[name]
        for p, v in fitted.best_params.items():
            assert v in grid[p]
        assert fitted.best_index == max(range(len(fitted.mean_scores)), key=lambda i: (fitted.mean_scores[i], -i))
    assert binary_set.score("DecisionTreeClassifier") > 80


def test_naive_bayes_matches_closed_form(spark, binary_set):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.functions import vector_to_array

    s = 0.2
    model = NaiveBayes(smoothing=s, modelType="multinomial").fit(binary_set.train)
    rows = binary_set.train.select("label", vector_to_array("features").alias("f")).collect()
    k = len(binary_set.prepared.labels)
    d = len(rows[0].f)
    for c in range(k):
        mine = [r.f for r in rows if r.label == c]
        sums = np.sum(mine, axis=0)
        prior = math.log((len(mine) + s) / (len(rows) + s * k))
        assert model.pi[c] == pytest.approx(prior, abs=1e-12)
        theta = [math.log((sums[j] + s) / (sums.sum() + s * d)) for j in range(d)]
        assert list(model.theta.toArray()[c]) == pytest.approx(theta, abs=1e-12)


def test_binary_only_classifiers_skip_multiclass(spark):
    ts = compare.build_training_set(planted(spark, classes=3), "target", ["x", "noise"], key="id")
    try:
        with pytest.raises(NotEligible):
            tune("LinearSVC", ts.train, ts.prepared.feature_names, ts.prepared.labels)
        assert ts.score("GBTClassifier") is None
        mlp = ts.fit("MultilayerPerceptronClassifier")
        assert mlp.model.weights.size == perceptron_weight_count(2, 3) == 387
    finally:
        ts.close()


def test_comparison_table_and_result_text(spark):
    table, ts = compare.compare_classifiers(
        planted(spark, n=300), "target", [{"name": "NaiveBayes"}, {"name": None}, {"name": "LinearSVC"}],
        ["x", "noise"], key="id", grids={"NaiveBayes": {"smoothing": [0.2]}, "LinearSVC": {"maxIter": [5], "regParam": [0.1]}},
        folds=2,
    )
    ts.close()
    rows = table.orderBy("position").collect()
    assert [(r.position, r.classifier) for r in rows] == [(1, "NaiveBayes"), (3, "LinearSVC")]
    for r in rows:
        assert r.result == str(r.accuracy_pct)[:5]


def test_unscaled_trees_get_enough_bins(spark):
    # Made-up rows: a string feature with more categories than the smallest bin count.
    rows = [(i, f"v{i % 25}", float(i % 7), "a" if i % 25 < 12 else "b") for i in range(400)]
    df = spark.createDataFrame(rows, "id long, cat string, num double, target string")
    ts = compare.build_training_set(df, "target", ["cat", "num"], key="id", scale=False)
    try:
        fitted = ts.fit("DecisionTreeClassifier", folds=2)
        assert min(p["maxBins"] for p in fitted.grid) >= 26
        assert ts.score("DecisionTreeClassifier") > 90
    finally:
        ts.close()


def test_naive_bayes_skipped_on_negative_unscaled_features(spark):
    # Made-up rows with a negative feature and scaling turned off.
    rows = [(i, float(i % 9) - 4.0, "a" if i % 2 else "b") for i in range(120)]
    df = spark.createDataFrame(rows, "id long, x double, target string")
    table, ts = compare.compare_classifiers(df, "target", ["NaiveBayes"], ["x"], key="id", scale=False)
    ts.close()
    row = table.first()
    assert row.accuracy_pct is None and row.result == "N/A"


def test_concurrency_does_not_change_scores(spark):
    grids = {"LogisticRegression": {"maxIter": [5, 10]}, "RandomForestClassifier": {"maxDepth": [2, 4]}}
    for n in (300, 3000):
        results = []
        for workers, parallelism in ((4, None), (1, 1)):
            table, ts = compare.compare_classifiers(
                planted(spark, n=n), "target", list(grids), ["x", "noise"],
                key="id", grids=grids, folds=2, workers=workers, parallelism=parallelism,
            )
            results.append(sorted(tuple(r) for r in table.collect()))
            ts.close()
        assert results[0] == results[1]


def test_partitions_follow_the_cores_not_the_rows():
    assert [compare.partition_count(n, 10_000, 12) for n in (0, 10_001, 300_000, 5_000_000)] == [1, 2, 12, 12]
    assert compare.partition_count(50_000_000, 10_000, 12) == 25


def test_more_rows_mean_fewer_fits_at_once():
    assert [compare.fits_at_once(n, 12) for n in (0, 1_000_000, 8_000_000, 50_000_000)] == [18_000_000, 18, 2, 1]
