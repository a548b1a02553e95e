"""Compare classifiers on one table: clean, prepare, split, tune and score each.

All classifiers of a comparison share one split and one fitted preparation.
The prepared training and test rows are persisted once and released when the
comparison ends; each classifier is tuned by cross-validation on the training
rows and scored on the test rows with one aggregate. Names are validated
before any fit. A classifier that cannot run on the label (a binary-only one
on more than two classes) still gets a row, scored ``N/A``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcompare.functions.columns import qcol
from tabcompare.functions.scores import format_score
from tabcompare.operators.classifiers import (
    DEFAULT_CV_PARALLELISM,
    KNOWN_CLASSIFIERS,
    REGISTRY,
    FittedClassifier,
    NotEligible,
    eligibility,
    tune,
)
from tabcompare.operators.clean import fill_nulls
from tabcompare.operators.evaluate import accuracy_pct
from tabcompare.operators.features import DEFAULT_MAX_CATEGORIES, PreparedFeatures, prepare_features
from tabcompare.operators.split import TEST, TRAIN, fold_assignment, hash_split, random_split
from tabcompare.workspace import checkpoint_root


def parse_algorithms(algorithms) -> list[tuple[int, str]]:
    """Turn a settings list into ``(position, name)`` entries, rejecting unknown names.

    Accepts names, ``{"name": ...}`` dicts, or a settings dict with an
    ``algorithm_list``. Positions are 1-based over the whole list; entries with
    a null or missing name are ignored; repeated names are kept. Any other
    name that is not exactly a registered classifier raises before any fit.
    """
    if isinstance(algorithms, Mapping):
        algorithms = algorithms.get("algorithm_list") or []
    entries: list[tuple[int, str]] = []
    for i, item in enumerate(algorithms or [], start=1):
        name = item.get("name") if isinstance(item, Mapping) else item
        if name is None:
            continue
        if name not in KNOWN_CLASSIFIERS:
            raise ValueError(f"unknown classifier {name!r}")
        entries.append((i, name))
    return entries


# Rows per partition of persisted training data. Iterative solvers run one Spark
# job per step, so tiny partitions only add scheduling work.
PARTITION_ROWS = 50_000

# The same for fits that run alone (final refits, the perceptron): with the cores
# otherwise idle, finer partitions spread each solver step.
REFIT_PARTITION_ROWS = 10_000

# Every step of a solver starts a task for each partition, and each task reports to the
# driver. Beyond one for each core, partitions therefore grow in size, up to this many rows.
PARTITIONS_PER_CORE = 1
LARGEST_PARTITION_ROWS = 2_000_000

# Each fit caches its own copy of its rows. Fits run side by side while the copies have
# at most this many rows for each core; one fit of more rows keeps all cores busy alone.
CACHED_ROWS_PER_CORE = 1_500_000


def partition_count(n_rows: int, partition_rows: int, cores: int) -> int:
    """Partitions for ``n_rows`` training rows: of ``partition_rows`` rows while the cores aren't all busy."""
    return max(1, min(-(-n_rows // partition_rows), PARTITIONS_PER_CORE * cores), -(-n_rows // LARGEST_PARTITION_ROWS))


def fits_at_once(n_rows: int, cores: int) -> int:
    """Fits on ``n_rows`` training rows whose cached copies the cluster should hold together."""
    return max(1, CACHED_ROWS_PER_CORE * cores // max(n_rows, 1))


def _partitioned(df: DataFrame, n_rows: int, partition_rows: int) -> DataFrame:
    """``df`` in partitions of about ``partition_rows`` rows, or larger ones if those are too many."""
    target = partition_count(n_rows, partition_rows, df.sparkSession.sparkContext.defaultParallelism)
    current = df.rdd.getNumPartitions()
    if current > target:
        return df.coalesce(target)
    return df.repartition(target) if current < target else df


@dataclass
class TrainingSet:
    """Prepared, persisted training and test rows shared by several classifiers."""

    prepared: PreparedFeatures
    train: DataFrame
    test: DataFrame
    fold_col: str | None = None
    key: str | None = None
    n_train: int = 0
    refit_partition_rows: int = REFIT_PARTITION_ROWS
    _solo_rows: DataFrame | None = None
    _lock: threading.Lock = field(default_factory=threading.Lock)
    #: The model of each classifier that was asked for last.
    fitted: dict[str, FittedClassifier] = field(default_factory=dict)
    _has_negative: bool | None = None
    #: Models and scores by classifier, grid, folds and seed.
    _models: dict[tuple, FittedClassifier] = field(default_factory=dict)
    _scores: dict[tuple, float | None] = field(default_factory=dict)

    @classmethod
    def from_prepared(
        cls,
        prepared: PreparedFeatures,
        split_col: str = "split",
        fold_col: str | None = None,
        key: str | None = None,
        partition_rows: int = PARTITION_ROWS,
        refit_partition_rows: int = REFIT_PARTITION_ROWS,
    ) -> "TrainingSet":
        keys = [qcol(key)] if key else []
        cols = [*keys, "label", "features"] + ([fold_col] if fold_col else [])
        counts = {
            r[split_col]: r["n"]
            for r in prepared.data.groupBy(split_col).agg(F.count(F.lit(1)).alias("n")).collect()
        }
        train = _partitioned(
            prepared.data.where(F.col(split_col) == TRAIN).select(*cols), counts.get(TRAIN, 0), partition_rows
        ).persist(StorageLevel.MEMORY_AND_DISK)
        test = _partitioned(
            prepared.data.where(F.col(split_col) == TEST).select(*keys, "label", "features"),
            counts.get(TEST, 0),
            partition_rows,
        ).persist(StorageLevel.MEMORY_AND_DISK)
        return cls(prepared, train, test, fold_col, key, counts.get(TRAIN, 0), refit_partition_rows)

    @property
    def n_classes(self) -> int:
        return self.prepared.n_classes

    def solo_rows(self) -> DataFrame:
        """The training rows partitioned for a fit that runs alone."""
        with self._lock:
            return self._make_solo_rows()

    def _make_solo_rows(self) -> DataFrame:
        if self._solo_rows is None:
            cores = self.train.sparkSession.sparkContext.defaultParallelism
            target = partition_count(self.n_train, self.refit_partition_rows, cores)
            self._solo_rows = self.train.repartition(target).persist(StorageLevel.MEMORY_AND_DISK)
        return self._solo_rows

    def fits_at_once(self) -> int:
        return fits_at_once(self.n_train, self.train.sparkSession.sparkContext.defaultParallelism)

    def has_negative_features(self) -> bool:
        """Whether any training feature value is negative (one aggregate, remembered)."""
        if self._has_negative is None:
            smallest = self.train.agg(F.min(F.array_min(vector_to_array(F.col("features"))))).first()[0]
            self._has_negative = smallest is not None and smallest < 0
        return self._has_negative

    def fit(self, name: str, grid=None, folds: int = 4, seed: int = 42, parallelism: int | None = None) -> FittedClassifier | None:
        """Tune one classifier, again if asked for another grid; ``None`` if it cannot run on these rows.

        Besides the label rule, a classifier that needs non-negative inputs
        (multinomial Naive Bayes) is skipped when unscaled features go below 0.
        ``parallelism`` is the number of fits at once; unless given, it follows from the rows.
        """
        if parallelism is None and self.fits_at_once() < DEFAULT_CV_PARALLELISM:
            parallelism = self.fits_at_once()
        if REGISTRY[name].needs_nonnegative and self.prepared.scaler_model() is None:
            if self.has_negative_features():
                return None
        asked = name, repr(grid), folds, seed
        if asked not in self._models:
            try:
                self._models[asked] = tune(
                    name,
                    self.train,
                    self.prepared.feature_names,
                    self.prepared.labels,
                    grid=grid,
                    folds=folds,
                    seed=seed,
                    fold_col=self.fold_col,
                    parallelism=parallelism,
                    min_bins=self.prepared.category_bins() if self.prepared.scaler_model() is None else None,
                    refit_rows=self.solo_rows(),
                )
            except NotEligible:
                return None
        self.fitted[name] = self._models[asked]
        return self.fitted[name]

    def score(
        self, name: str, grid=None, folds: int = 4, seed: int = 42, parallelism: int | None = None
    ) -> float | None:
        """Hold-out accuracy in percent of the classifier so tuned, ``None`` if skipped."""
        asked = name, repr(grid), folds, seed
        if asked not in self._scores:
            ok, _ = eligibility(name, self.n_classes)
            fitted = self.fit(name, grid, folds, seed, parallelism) if ok else None
            self._scores[asked] = (
                None if fitted is None else accuracy_pct(fitted.model.transform(self.test))
            )
        return self._scores[asked]

    def score_all(
        self, names: Sequence[str], workers: int = 4, grids: Mapping[str, Mapping[str, Sequence[float]]] | None = None, **fit_args
    ) -> dict[str, float | None]:
        """Tune and score several classifiers, up to ``workers`` at a time; returns name → accuracy.

        Each fit caches its own copy of its rows, so the more rows there are, the fewer
        classifiers and fits run side by side. That changes no result.
        """
        distinct = list(dict.fromkeys(names))
        if not distinct:
            return {}
        workers = max(1, min(workers, len(distinct), self.fits_at_once()))
        if fit_args.get("parallelism") is None and self.fits_at_once() < workers * DEFAULT_CV_PARALLELISM:
            fit_args["parallelism"] = self.fits_at_once() // workers
        with ThreadPoolExecutor(max_workers=workers) as pool:
            scores = pool.map(lambda n: self.score(n, grid=(grids or {}).get(n), **fit_args), distinct)
            return dict(zip(distinct, scores, strict=True))

    def close(self) -> None:
        if self._solo_rows is not None:
            self._solo_rows.unpersist()
        self.train.unpersist()
        self.test.unpersist()


def build_training_set(
    df: DataFrame,
    target: str,
    features: Sequence[str] | None = None,
    *,
    key: str | None = None,
    seed: int = 42,
    null_target: str = "drop",
    fit_on: str = "train",
    fractional: str = "double",
    scale: bool = True,
    treat_outliers: bool = False,
    split_salt: str = "42",
    fold_salt: str = "7",
    keyed_folds: bool = True,
    split_col: str | None = None,
    max_categories: int = DEFAULT_MAX_CATEGORIES,
    partition_rows: int = PARTITION_ROWS,
    refit_partition_rows: int = REFIT_PARTITION_ROWS,
) -> TrainingSet:
    """Clean, split and prepare ``df`` for training on ``target``.

    ``null_target="drop"`` removes unlabelled rows; ``"fill"`` turns a null
    target into 0 (or "0") like any other column. With ``key`` the split is the
    key's hash bucket (train below 70 of 100) and folds are the key's hash
    under another salt; otherwise the split is a seeded random 70/30 draw and
    cross-validation draws its own seeded folds.
    """
    if features is None:
        from tabcompare.operators.features import default_features

        features = default_features(df.schema, target)
    needed = list(dict.fromkeys([*([key] if key else []), target, *features]))
    given = [qcol(split_col).alias("split")] if split_col else []
    rows = df.select(*[qcol(c) for c in needed], *given)
    if null_target == "drop":
        rows = rows.where(qcol(target).isNotNull())
    elif null_target == "fill":
        rows = fill_nulls(rows, exclude=[c for c in rows.columns if c != target])
    else:
        raise ValueError("null_target must be 'drop' or 'fill'")
    fold_col = None
    if not split_col:
        rows = hash_split(rows, key, salt=split_salt, bucket_col=None) if key else random_split(rows, seed=seed)
    if key and keyed_folds:
        rows = fold_assignment(rows, key, salt=fold_salt, fold_col="__fold")
        fold_col = "__fold"
    # A random draw depends on how rows are laid out; stored once, every later pass sees the same split.
    checkpoint_root(df.sparkSession)
    rows = rows.checkpoint()
    prepared = prepare_features(
        rows,
        target,
        features,
        split_col="split",
        fit_on=fit_on,
        fractional=fractional,
        scale=scale,
        treat_outliers=treat_outliers,
        keep=[c for c in (key, fold_col) if c],
        max_categories=max_categories,
    )
    return TrainingSet.from_prepared(
        prepared, fold_col=fold_col, key=key, partition_rows=partition_rows, refit_partition_rows=refit_partition_rows
    )


def result_table(spark, rows: Sequence[tuple[int, str, float | None]]) -> DataFrame:
    """``(position, classifier, accuracy_pct, result)`` with the five-character result text."""
    df = spark.createDataFrame(list(rows), "position int, classifier string, accuracy_pct double")
    return df.withColumn("result", format_score(F.col("accuracy_pct")))


def compare_classifiers(
    df: DataFrame,
    target: str,
    algorithms,
    features: Sequence[str] | None = None,
    *,
    key: str | None = None,
    seed: int = 42,
    grids: Mapping[str, Mapping[str, Sequence[float]]] | None = None,
    folds: int = 4,
    null_target: str = "drop",
    fit_on: str = "train",
    fractional: str = "double",
    scale: bool = True,
    treat_outliers: bool = False,
    max_categories: int = DEFAULT_MAX_CATEGORIES,
    parallelism: int | None = None,
    workers: int = 4,
) -> tuple[DataFrame, TrainingSet]:
    """Tune and score each named classifier on one shared split.

    Returns the result table ``(position, classifier, accuracy_pct, result)``
    in settings order (not ranked) and the training set with its fitted
    models; call ``close()`` on it to release the persisted rows.
    """
    entries = parse_algorithms(algorithms)
    ts = build_training_set(
        df,
        target,
        features,
        key=key,
        seed=seed,
        null_target=null_target,
        fit_on=fit_on,
        fractional=fractional,
        scale=scale,
        treat_outliers=treat_outliers,
        max_categories=max_categories,
    )
    try:
        scores = ts.score_all([n for _, n in entries], workers, grids, folds=folds, seed=seed, parallelism=parallelism)
        rows = [(position, name, scores[name]) for position, name in entries]
    except Exception:
        ts.close()
        raise
    return result_table(df.sparkSession, rows), ts
