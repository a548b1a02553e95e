"""Models in use: inspection, shuffled features, growing results and stored predictions."""

import os

import numpy as np
import pytest

from tabcompare.operators import compare, profile
from tests.test_classifiers import planted


@pytest.fixture(scope="module")
def two_classes(spark):
    ts = compare.build_training_set(planted(spark), "target", ["x", "noise", "tag"], key="id")
    yield ts
    ts.close()


def test_models_and_scores_are_kept_apart_by_grid(two_classes):
    shallow, deep = {"maxDepth": [1]}, {"maxDepth": [10]}
    scores = [two_classes.score("RandomForestClassifier", grid=g, folds=2) for g in (shallow, deep)]
    for grid, score in zip((shallow, deep), scores, strict=True):
        fitted = two_classes.fit("RandomForestClassifier", grid=grid, folds=2)
        assert fitted.best_params == {"maxDepth": grid["maxDepth"][0]}
        assert score == pytest.approx(fitted.model.transform(two_classes.test).where("label = prediction").count() * 100 / two_classes.test.count())
    assert two_classes.score("RandomForestClassifier", grid=shallow, folds=2) == scores[0]


def test_unfamiliar_values_match_a_plain_count(spark):
    # Made-up rows with missing numbers, NaN and texts that differ by case only.
    known = [(1.0, 5, "a", True), (3.0, None, None, None)]
    new = [(0.5, 5, "A", False), (float("nan"), 6, None, None), (None, 0, "a", True), (3.0, -1, "b", True), (3.1, 5, "b", True)]
    kind = "x double, n int, t string, b boolean"
    got = profile.unfamiliar_values(spark.createDataFrame(known, kind), spark.createDataFrame(new, kind), ["x", "t", "n", "b"])
    assert {r.feature: tuple(r)[1:] for r in got.collect()} == {
        "x": (5, 2, 4, 80.0), "t": (5, 1, 3, 60.0), "n": (5, 0, 2, 40.0), "b": (5, 1, 0, 0.0),
    }
    nothing = profile.unfamiliar_values(spark.createDataFrame(known, kind), spark.createDataFrame([], kind), ["x", "t"]).collect()
    assert all(r.new_rows == 0 and r.outside == 0 and r.outside_pct is None for r in nothing)
