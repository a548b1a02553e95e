"""Classifier jobs on passengers: tuning, scoring, evaluation and model inspection.

All jobs here use the keyed hash split (train if the passenger id's bucket is
below 70 of 100) with preparation fitted on the training rows, and keyed
cross-validation folds, so their results are repeatable on any cluster. Every
job prepares, tunes and fits on the table as it is when the job runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcompare.operators import evaluate, inspection
from tabcompare.operators.classifiers import FittedClassifier
from tabcompare.operators.compare import TrainingSet, build_training_set
from tabcompare.operators.results import union_results
from tabcompare.plans.passengers import FEATURES, KEY, TARGET, passengers

# Smoothing of the reproducible Naive Bayes model and the grid of its keyed cross-validation.
NAIVE_BAYES_SMOOTHING = 0.2
NAIVE_BAYES_CV_GRID = [0.2, 0.4, 0.6]

# Classifiers whose grid points are reported together, in this order.
TUNED_CLASSIFIERS = [
    "LogisticRegression",
    "LinearSVC",
    "NaiveBayes",
    "RandomForestClassifier",
    "GBTClassifier",
    "DecisionTreeClassifier",
]


@contextmanager
def training_set(spark: SparkSession, base_dir: str, target: str = TARGET) -> Iterator[TrainingSet]:
    """Prepared hash-split rows for ``target``, released at the end of the block."""
    ts = build_training_set(passengers(spark, base_dir), target, [f for f in FEATURES if f != target], key=KEY)
    try:
        yield ts
    finally:
        ts.close()


def _tuned_row(spark: SparkSession, base_dir: str, name: str, target: str = TARGET) -> DataFrame:
    with training_set(spark, base_dir, target) as ts:
        fitted = ts.fit(name)
        score = ts.score(name)
    return spark.createDataFrame(
        [(name, fitted.best_params, fitted.best_score, score)],
        "classifier string, best_params map<string,double>, mean_f1 double, accuracy_pct double",
    )


def logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tuned logistic regression: chosen iteration count, CV F1 and hold-out accuracy."""
    return _tuned_row(spark, base_dir, "LogisticRegression")


def linear_svc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tuned linear SVM on the binary survival label."""
    return _tuned_row(spark, base_dir, "LinearSVC")


def naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tuned multinomial Naive Bayes on the scaled, non-negative features."""
    return _tuned_row(spark, base_dir, "NaiveBayes")


def random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tuned random forest: chosen depth and hold-out accuracy."""
    return _tuned_row(spark, base_dir, "RandomForestClassifier")


def gradient_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tuned gradient-boosted trees on the binary survival label."""
    return _tuned_row(spark, base_dir, "GBTClassifier")


def decision_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tuned decision tree: chosen bin count and hold-out accuracy."""
    return _tuned_row(spark, base_dir, "DecisionTreeClassifier")


def one_vs_rest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tuned one-vs-rest logistic regression on the three-class ticket class."""
    return _tuned_row(spark, base_dir, "OneVsRest", "ticket_class")


def multilayer_perceptron(spark: SparkSession, base_dir: str) -> DataFrame:
    """One perceptron fit without tuning: layers, weight count and hold-out accuracy."""
    with training_set(spark, base_dir) as ts:
        name = "MultilayerPerceptronClassifier"
        fitted = ts.fit(name)
        score = ts.score(name)
        return spark.createDataFrame(
            [(name, fitted.layers, inspection.perceptron_weights(fitted), score)],
            "classifier string, layers array<int>, n_weights int, accuracy_pct double",
        )


def _grid_rows(fitted: FittedClassifier) -> list[tuple]:
    return [
        (fitted.name, i, params, fitted.mean_scores[i], i == fitted.best_index)
        for i, params in enumerate(fitted.grid)
    ]


def cross_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logistic regression grid point with its mean CV F1 and the chosen one."""
    with training_set(spark, base_dir) as ts:
        fitted = ts.fit("LogisticRegression")
    return spark.createDataFrame(
        [row[1:] for row in _grid_rows(fitted)],
        "grid_index int, params map<string,double>, mean_f1 double, is_best boolean",
    )


def cv_grid_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """All grid points of all tuned classifiers with mean CV F1 and each chosen point."""
    with training_set(spark, base_dir) as ts:
        rows = [row for name in TUNED_CLASSIFIERS for row in _grid_rows(ts.fit(name))]
        return spark.createDataFrame(
            rows,
            "classifier string, grid_index int, params map<string,double>, mean_f1 double, is_best boolean",
        )


def _naive_bayes_model(ts: TrainingSet):
    return NaiveBayes(
        featuresCol="features", labelCol="label", modelType="multinomial", smoothing=NAIVE_BAYES_SMOOTHING
    ).fit(ts.train)


def naive_bayes_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted Naive Bayes log class priors and per-slot log probabilities."""
    with training_set(spark, base_dir) as ts:
        model = _naive_bayes_model(ts)
        pi = model.pi.toArray()
        theta = model.theta.toArray()
        labels = [float(v) for v in range(len(pi))]
        rows = [
            (labels[c], name, float(pi[c]), float(theta[c][j]))
            for c in range(len(pi))
            for j, name in enumerate(ts.prepared.feature_names)
        ]
        return spark.createDataFrame(
            rows, "label double, feature string, log_prior double, log_theta double"
        )


def naive_bayes_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out predictions of Naive Bayes fitted on the training rows."""
    with training_set(spark, base_dir) as ts:
        return _naive_bayes_model(ts).transform(ts.test).select(KEY, "label", "prediction")


def naive_bayes_cross_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive Bayes smoothing cross-validated on keyed folds: mean F1 per grid point."""
    with training_set(spark, base_dir) as ts:
        nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial")
        grid = ParamGridBuilder().addGrid(nb.smoothing, NAIVE_BAYES_CV_GRID).build()
        cv = CrossValidator(
            estimator=nb,
            estimatorParamMaps=grid,
            evaluator=MulticlassClassificationEvaluator(metricName="f1"),
            numFolds=4,
            foldCol=ts.fold_col,
            parallelism=len(grid),
        )
        scores = [float(s) for s in cv.fit(ts.train).avgMetrics]
        best = max(range(len(scores)), key=lambda i: (scores[i], -i))
        return spark.createDataFrame(
            [(s, scores[i], i == best) for i, s in enumerate(NAIVE_BAYES_CV_GRID)],
            "smoothing double, mean_f1 double, is_best boolean",
        )


def predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out class predictions of the tuned logistic regression."""
    with training_set(spark, base_dir) as ts:
        return evaluate.predict(ts.fit("LogisticRegression"), ts.test).select(KEY, "label", "prediction")


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out accuracy of the reproducible Naive Bayes predictions."""
    return evaluate.accuracy(naive_bayes_predict(spark, base_dir))


def weighted_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted F1 of the reproducible Naive Bayes predictions."""
    return evaluate.weighted_f1(naive_bayes_predict(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (label, prediction) of the reproducible Naive Bayes predictions."""
    return evaluate.confusion_matrix(naive_bayes_predict(spark, base_dir))


def per_class_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall and F1 per class of the reproducible Naive Bayes predictions."""
    return evaluate.per_class_f1(naive_bayes_predict(spark, base_dir))


TREE_CLASSIFIERS = ["DecisionTreeClassifier", "RandomForestClassifier", "GBTClassifier"]


def feature_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importances of the tuned tree, forest and boosted models by feature name."""
    with training_set(spark, base_dir) as ts:
        return union_results([inspection.feature_importances(spark, ts.fit(n)) for n in TREE_CLASSIFIERS])


def logistic_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients and intercepts of the tuned logistic regression."""
    with training_set(spark, base_dir) as ts:
        return inspection.logistic_coefficients(spark, ts.fit("LogisticRegression"))


def svc_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weights of the tuned linear SVM by feature name."""
    with training_set(spark, base_dir) as ts:
        return inspection.svc_coefficients(spark, ts.fit("LinearSVC"))


def one_vs_rest_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and weights of each per-class model of the tuned one-vs-rest classifier."""
    with training_set(spark, base_dir, "ticket_class") as ts:
        fitted = ts.fit("OneVsRest")
    return inspection.one_vs_rest_coefficients(spark, fitted)


def model_inspection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everything the tuned models expose, as one long table."""
    with training_set(spark, base_dir) as ts:
        schema = "classifier string, kind string, class_index int, feature string, value double"
        parts = []
        for name in TREE_CLASSIFIERS:
            parts.append(
                inspection.feature_importances(spark, ts.fit(name)).select(
                    "classifier",
                    F.lit("importance").alias("kind"),
                    F.lit(None).cast("int").alias("class_index"),
                    "feature",
                    F.col("importance").alias("value"),
                )
            )
        lr = inspection.logistic_coefficients(spark, ts.fit("LogisticRegression"))
        parts.append(
            lr.select(
                F.lit("LogisticRegression").alias("classifier"),
                F.lit("coefficient").alias("kind"),
                "class_index",
                "feature",
                F.col("coefficient").alias("value"),
            )
        )
        parts.append(
            lr.select("class_index", "intercept")
            .distinct()
            .select(
                F.lit("LogisticRegression").alias("classifier"),
                F.lit("intercept").alias("kind"),
                "class_index",
                F.lit(None).cast("string").alias("feature"),
                F.col("intercept").alias("value"),
            )
        )
        parts.append(
            inspection.svc_coefficients(spark, ts.fit("LinearSVC")).select(
                F.lit("LinearSVC").alias("classifier"),
                F.lit("coefficient").alias("kind"),
                F.lit(None).cast("int").alias("class_index"),
                "feature",
                F.col("coefficient").alias("value"),
            )
        )
        mlp = ts.fit("MultilayerPerceptronClassifier")
        parts.append(
            spark.createDataFrame(
                [("MultilayerPerceptronClassifier", "weight_count", None, None, float(inspection.perceptron_weights(mlp)))],
                schema,
            )
        )
        return union_results(parts)

