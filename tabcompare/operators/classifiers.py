"""Classifier registry and cross-validated tuning on MLlib.

Each registered classifier is a built-in MLlib estimator with a default tuning
grid. Tuning scores every grid point by mean weighted F1 over k folds of the
training rows, keeps the first best point on ties and refits it on all
training rows; the multilayer perceptron is fitted once. All (fold, grid
point) fits are submitted together as concurrent Spark jobs, so small
iterative fits overlap instead of queueing behind each other.
Folds come from a keyed hash column when one is given, so they do not depend
on partitioning; otherwise from a seeded random draw.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The seven classifiers of a default comparison, in the order it runs them.
SHIPPED_CLASSIFIERS = (
    "LogisticRegression",
    "LinearSVC",
    "NaiveBayes",
    "RandomForestClassifier",
    "GBTClassifier",
    "DecisionTreeClassifier",
    "MultilayerPerceptronClassifier",
)

# Every name a comparison accepts; names match exactly (case and spaces matter).
KNOWN_CLASSIFIERS = SHIPPED_CLASSIFIERS + ("OneVsRest",)

# Default tuning grids: parameter name -> values; the first parameter varies slowest.
DEFAULT_GRIDS: dict[str, dict[str, list[float]]] = {
    "LogisticRegression": {"maxIter": [10, 15, 20]},
    "LinearSVC": {"maxIter": [10, 15], "regParam": [0.1, 0.01]},
    "NaiveBayes": {"smoothing": [0.0, 0.2, 0.4, 0.6]},
    "RandomForestClassifier": {"maxDepth": [2, 5, 10]},
    "GBTClassifier": {"maxIter": [10, 15, 50, 100]},
    "DecisionTreeClassifier": {"maxBins": [10, 20, 40, 80, 100]},
    "OneVsRest": {"regParam": [0.1, 0.01]},
}

# Multilayer perceptron settings: one hidden layer of 64 units.
PERCEPTRON_HIDDEN = 64
PERCEPTRON_MAX_ITER = 100
PERCEPTRON_BLOCK_SIZE = 128
PERCEPTRON_SEED = 1234

# Most (fold, grid point) fits run at once during cross-validation.
DEFAULT_CV_PARALLELISM = 8

# Classifiers whose MLlib implementation supports two classes only.
BINARY_ONLY = frozenset({"LinearSVC", "GBTClassifier"})


class NotEligible(Exception):
    """The classifier cannot run on this label."""


@dataclass(frozen=True)
class ClassifierSpec:
    name: str
    make: Callable[[str, str, int], Estimator]
    binary_only: bool = False
    needs_nonnegative: bool = False
    tuned: bool = True

    def grid_owner(self, estimator: Estimator):
        """The object whose params the grid varies (the base model for one-vs-rest)."""
        return estimator.getClassifier() if isinstance(estimator, OneVsRest) else estimator


def _lr(f: str, l: str, seed: int) -> Estimator:
    return LogisticRegression(featuresCol=f, labelCol=l)


def _svc(f: str, l: str, seed: int) -> Estimator:
    return LinearSVC(featuresCol=f, labelCol=l)


def _nb(f: str, l: str, seed: int) -> Estimator:
    return NaiveBayes(featuresCol=f, labelCol=l, modelType="multinomial")


def _rf(f: str, l: str, seed: int) -> Estimator:
    return RandomForestClassifier(featuresCol=f, labelCol=l, seed=seed)


def _gbt(f: str, l: str, seed: int) -> Estimator:
    return GBTClassifier(featuresCol=f, labelCol=l, seed=seed)


def _dt(f: str, l: str, seed: int) -> Estimator:
    return DecisionTreeClassifier(featuresCol=f, labelCol=l, seed=seed)


def _mlp(f: str, l: str, seed: int) -> Estimator:
    return MultilayerPerceptronClassifier(
        featuresCol=f,
        labelCol=l,
        maxIter=PERCEPTRON_MAX_ITER,
        blockSize=PERCEPTRON_BLOCK_SIZE,
        seed=PERCEPTRON_SEED,
    )


def _ovr(f: str, l: str, seed: int) -> Estimator:
    return OneVsRest(
        classifier=LogisticRegression(featuresCol=f, labelCol=l), featuresCol=f, labelCol=l
    )


REGISTRY: dict[str, ClassifierSpec] = {
    "LogisticRegression": ClassifierSpec("LogisticRegression", _lr),
    "LinearSVC": ClassifierSpec("LinearSVC", _svc, binary_only=True),
    "NaiveBayes": ClassifierSpec("NaiveBayes", _nb, needs_nonnegative=True),
    "RandomForestClassifier": ClassifierSpec("RandomForestClassifier", _rf),
    "GBTClassifier": ClassifierSpec("GBTClassifier", _gbt, binary_only=True),
    "DecisionTreeClassifier": ClassifierSpec("DecisionTreeClassifier", _dt),
    "MultilayerPerceptronClassifier": ClassifierSpec(
        "MultilayerPerceptronClassifier", _mlp, tuned=False
    ),
    "OneVsRest": ClassifierSpec("OneVsRest", _ovr),
}


def eligibility(name: str, n_classes: int) -> tuple[bool, str | None]:
    """Whether ``name`` can run on a label with ``n_classes`` values, and why not."""
    spec = REGISTRY[name]
    if spec.binary_only and n_classes != 2:
        return False, "binary only"
    return True, None


def perceptron_layers(n_features: int, n_classes: int) -> list[int]:
    return [n_features, PERCEPTRON_HIDDEN, n_classes]


def perceptron_weight_count(n_features: int, n_classes: int) -> int:
    """Weights of a one-hidden-layer perceptron, biases included."""
    return PERCEPTRON_HIDDEN * (n_features + 1) + (PERCEPTRON_HIDDEN + 1) * n_classes


@dataclass
class FittedClassifier:
    """A tuned (or, for the perceptron, singly fitted) classifier."""

    name: str
    model: Model
    feature_names: list[str]
    labels: list[str]
    best_params: dict[str, float] = field(default_factory=dict)
    grid: list[dict[str, float]] = field(default_factory=list)
    mean_scores: list[float] = field(default_factory=list)
    best_index: int | None = None
    layers: list[int] | None = None

    @property
    def best_score(self) -> float | None:
        return None if self.best_index is None else self.mean_scores[self.best_index]


def build_grid(spec: ClassifierSpec, estimator: Estimator, grid: Mapping[str, Sequence[float]]):
    owner = spec.grid_owner(estimator)
    builder = ParamGridBuilder()
    for pname, values in grid.items():
        builder = builder.addGrid(owner.getParam(pname), list(values))
    return builder.build()


def tune(
    name: str,
    train: DataFrame,
    feature_names: Sequence[str],
    labels: Sequence[str],
    grid: Mapping[str, Sequence[float]] | None = None,
    folds: int = 4,
    seed: int = 42,
    fold_col: str | None = None,
    parallelism: int | None = None,
    features_col: str = "features",
    label_col: str = "label",
    min_bins: int | None = None,
    refit_rows: DataFrame | None = None,
) -> FittedClassifier:
    """Tune ``name`` on ``train`` by k-fold cross-validation and refit the best point.

    Scores are mean weighted F1 over the folds; the first best grid point wins
    ties. Raises :class:`NotEligible` for a binary-only classifier on another
    label. ``train`` should be persisted by the caller: every fold reads it.
    ``parallelism`` caps the concurrent fits. ``min_bins`` raises tree bin
    counts to the largest category count, which unscaled categorical features
    need. ``refit_rows`` are the same training rows, partitioned for fits
    that run alone (the final refit and the single perceptron fit).
    """
    if name not in REGISTRY:
        raise ValueError(f"unknown classifier {name!r}")
    spec = REGISTRY[name]
    n_classes = len(labels)
    ok, reason = eligibility(name, n_classes)
    if not ok:
        raise NotEligible(f"{name}: {reason}")
    estimator = spec.make(features_col, label_col, seed)
    if not spec.tuned:
        layers = perceptron_layers(len(feature_names), n_classes)
        estimator.setLayers(layers)
        return FittedClassifier(
            name, estimator.fit(train if refit_rows is None else refit_rows), list(feature_names), list(labels), layers=layers
        )
    grid = dict(grid if grid is not None else DEFAULT_GRIDS[name])
    if min_bins and estimator.hasParam("maxBins"):
        estimator.setMaxBins(max(estimator.getMaxBins(), min_bins))
        if "maxBins" in grid:
            grid["maxBins"] = [max(int(v), min_bins) for v in grid["maxBins"]]
    maps = build_grid(spec, estimator, grid)
    evaluator = MulticlassClassificationEvaluator(
        metricName="f1", labelCol=label_col, predictionCol="prediction"
    )
    if isinstance(estimator, GBTClassifier) and set(grid) == {"maxIter"} and _deterministic_boosting(estimator):
        scores = boosting_prefix_scores(
            estimator, [int(v) for v in grid["maxIter"]], train, folds=folds, seed=seed,
            fold_col=fold_col, parallelism=parallelism, features_col=features_col, label_col=label_col,
        )
    else:
        scores = cross_validate(
            estimator, maps, train, evaluator, folds=folds, seed=seed, fold_col=fold_col,
            parallelism=parallelism,
        )
    best = max(range(len(scores)), key=lambda i: (scores[i], -i))
    points = [{p.name: float(v) for p, v in m.items()} for m in maps]
    return FittedClassifier(
        name,
        estimator.fit(train if refit_rows is None else refit_rows, maps[best]),
        list(feature_names),
        list(labels),
        best_params=points[best],
        grid=points,
        mean_scores=scores,
        best_index=best,
    )


def fit_again(tuned: FittedClassifier, rows: DataFrame, labels: Sequence[str], seed: int = 42) -> FittedClassifier:
    """Fit a tuned classifier with its chosen parameters on other prepared rows."""
    grid = {name: [value] for name, value in tuned.best_params.items()}
    spec = REGISTRY[tuned.name]
    estimator = spec.make("features", "label", seed)
    if tuned.layers:
        estimator.setLayers([*tuned.layers[:-1], len(labels)])
    model = estimator.fit(rows, build_grid(spec, estimator, grid)[0])
    return replace(tuned, model=model, labels=list(labels))


def with_folds(train: DataFrame, folds: int, seed: int, fold_col: str | None):
    """``train`` and its fold column: ``fold_col`` if given, else a seeded uniform draw."""
    if fold_col:
        return train, F.col(fold_col)
    data = train.withColumn("__cv_fold", F.floor(F.rand(seed) * folds).cast("int"))
    return data, F.col("__cv_fold")


def _deterministic_boosting(estimator: GBTClassifier) -> bool:
    """Boosting without row or feature sampling: each round depends only on the
    rounds before it, so the first k trees of a long fit are the k-round model."""
    return (
        estimator.getSubsamplingRate() == 1.0
        and estimator.getFeatureSubsetStrategy() in ("all", "auto")
        and not estimator.isSet(estimator.validationIndicatorCol)
    )


def boosting_prefix_scores(
    estimator: GBTClassifier,
    iterations: Sequence[int],
    train: DataFrame,
    folds: int = 4,
    seed: int = 42,
    fold_col: str | None = None,
    parallelism: int | None = None,
    features_col: str = "features",
    label_col: str = "label",
) -> list[float]:
    """Mean weighted F1 over folds of boosted trees with each of ``iterations`` rounds.

    Each fold is fitted once with the most rounds; the k-round model is the
    first k trees of that ensemble (margin = Σ weight·tree, class 1 when the
    margin is positive), so every grid point is scored from one fit per fold
    with one aggregate over the fold's validation rows.
    """
    data, fold = with_folds(train, folds, seed, fold_col)
    longest = max(iterations)

    def run(f: int) -> list[float]:
        model = estimator.fit(data.where(fold != f), {estimator.maxIter: longest})
        valid = data.where(fold == f).select(F.col(label_col).alias("__label"), features_col)
        weights = model.treeWeights
        for i, tree in enumerate(model.trees):
            valid = tree.copy().setFeaturesCol(features_col).setPredictionCol(f"__tree{i}").transform(valid)
        points = []
        for j, k in enumerate(iterations):
            margin = sum((F.col(f"__tree{i}") * F.lit(weights[i]) for i in range(k)), F.lit(0.0))
            points.append(
                F.struct(F.lit(j).alias("point"), F.when(margin > 0, 1.0).otherwise(0.0).alias("prediction"))
            )
        counts = (
            valid.select("__label", F.inline(F.array(*points)))
            .groupBy("point", "__label", "prediction")
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        )
        return [
            weighted_f1_from_counts(
                {(r["__label"], r["prediction"]): r["n"] for r in counts if r["point"] == j}
            )
            for j in range(len(iterations))
        ]

    with ThreadPoolExecutor(max_workers=parallelism or folds) as pool:
        per_fold = list(pool.map(run, range(folds)))
    return [sum(scores[j] for scores in per_fold) / folds for j in range(len(iterations))]


def weighted_f1_from_counts(counts: Mapping[tuple[float, float], int]) -> float:
    """Weighted F1 from (label, prediction) → rows: Σ_c share_c × 2TP_c / (2TP_c + FP_c + FN_c)."""
    total = sum(counts.values())
    if total == 0:
        return 0.0
    labels = {lab for lab, _ in counts}
    score = 0.0
    for c in labels:
        tp = counts.get((c, c), 0)
        true_c = sum(n for (lab, _), n in counts.items() if lab == c)
        pred_c = sum(n for (_, pred), n in counts.items() if pred == c)
        if true_c + pred_c:
            score += true_c / total * (2 * tp / (true_c + pred_c))
    return score


def cross_validate(
    estimator: Estimator,
    param_maps: list,
    train: DataFrame,
    evaluator,
    folds: int = 4,
    seed: int = 42,
    fold_col: str | None = None,
    parallelism: int | None = None,
) -> list[float]:
    """Mean evaluator score of each param map over ``folds`` folds of ``train``.

    Each (fold, param map) pair is fitted on the other folds and scored on its
    fold; all pairs run as concurrent Spark jobs over the one persisted
    ``train`` (folds are filters, not copies). Folds come from ``fold_col``
    when given, else from a seeded uniform draw per row.
    """
    data, fold = with_folds(train, folds, seed, fold_col)
    tasks = [(f, j) for f in range(folds) for j in range(len(param_maps))]

    def run(task: tuple[int, int]) -> float:
        f, j = task
        model = estimator.fit(data.where(fold != f), param_maps[j])
        return float(evaluator.evaluate(model.transform(data.where(fold == f))))

    workers = parallelism or min(len(tasks), DEFAULT_CV_PARALLELISM)
    with ThreadPoolExecutor(max_workers=workers) as pool:
        results = list(pool.map(run, tasks))
    totals = [0.0] * len(param_maps)
    for (f, j), score in zip(tasks, results):
        totals[j] += score
    return [t / folds for t in totals]
