"""Feature preparation: slot order, label and category indexes, vectors and scaling.

Preparation is an ML ``Pipeline`` whose stages are built-in Spark stages
(``SQLTransformer``, ``StringIndexer``, ``VectorAssembler``, ``MinMaxScaler``)
plus one small clamp stage. Fitting it on training rows only and applying the
fitted ``PipelineModel`` to test rows and to streams keeps every row prepared
with the same state. Indexes follow falling row count with ties in ascending
text, so the most frequent value is 0; a value never seen while fitting gets
the next index.

The fitted model holds the values of text features with up to ``DEFAULT_MAX_CATEGORIES``
of them; features with more find their indexes, which are the same, in a written dictionary.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import MinMaxScaler, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcompare.functions.columns import (
    CATEGORICAL,
    NUMERIC,
    UNSUPPORTED,
    column_role,
    is_fractional,
    qcol,
)
from tabcompare.functions.vectors import clamp_unit_interval
from tabcompare.operators.dictionary import DictionaryIndexer, ranked_values

# Text features with more distinct values are indexed by a join with a written dictionary.
DEFAULT_MAX_CATEGORIES = 10_000

_LABEL_TEXT = "__tc_label_text"
_LABEL = "__tc_label"
_RAW = "__tc_raw"
_SCALED = "__tc_scaled"
_FEATURES = "__tc_features"


@dataclass(frozen=True)
class Slot:
    """One position of the feature vector."""

    index: int
    feature: str
    source_column: str
    role: str

    @property
    def work_col(self) -> str:
        return f"__tc_in_{self.index}"

    @property
    def indexed_col(self) -> str:
        return f"__tc_idx_{self.index}"


def default_features(schema: T.StructType, target: str | None) -> list[str]:
    """Every column but the target whose type can be a feature."""
    return [
        f.name
        for f in schema.fields
        if f.name != target and column_role(f.dataType) != UNSUPPORTED
    ]


def feature_slots(schema: T.StructType, features: Sequence[str]) -> list[Slot]:
    """Vector slot order: numeric names sorted, then ``<column>_num`` names sorted,
    both by code point (so ``aB_num`` precedes ``a_num``)."""
    numeric: list[tuple[str, str, str]] = []
    categorical: list[tuple[str, str, str]] = []
    for name in features:
        if name not in schema.names:
            raise ValueError(f"feature {name!r} is not a column")
        role = column_role(schema[name].dataType)
        if role == NUMERIC:
            numeric.append((name, name, NUMERIC))
        elif role == CATEGORICAL:
            categorical.append((f"{name}_num", name, CATEGORICAL))
        else:
            raise ValueError(f"feature {name!r} has unsupported type {schema[name].dataType}")
    ordered = sorted(numeric) + sorted(categorical)
    return [Slot(i, *t) for i, t in enumerate(ordered)]


def slot_table(spark, slots: Sequence[Slot]) -> DataFrame:
    """The slot order as a table: ``(slot, feature, source_column, role)``."""
    return spark.createDataFrame(
        [(s.index, s.feature, s.source_column, s.role) for s in slots],
        "slot int, feature string, source_column string, role string",
    )


def select_features(df: DataFrame, slots: Sequence[Slot], keep: Sequence[str] = ()) -> DataFrame:
    """Project the source columns of the slots, in slot order, after ``keep``."""
    seen: list[str] = []
    for s in slots:
        if s.source_column not in seen:
            seen.append(s.source_column)
    return df.select(*[qcol(k) for k in keep], *[qcol(c) for c in seen])


def _sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _clean_sql(schema: T.StructType, slot: Slot, fractional: str) -> str:
    """SQL for a slot's cleaned input: numbers as double with null/NaN → 0,
    booleans as 0/1, text with null → '0'."""
    c = _sql_name(slot.source_column)
    dtype = schema[slot.source_column].dataType
    if slot.role == CATEGORICAL:
        return f"COALESCE(CAST({c} AS STRING), '0')"
    if isinstance(dtype, T.BooleanType):
        return f"COALESCE(CAST(CAST({c} AS INT) AS DOUBLE), 0D)"
    if is_fractional(dtype):
        if fractional == "int":
            return f"COALESCE(CAST(try_cast({c} AS INT) AS DOUBLE), 0D)"
        if fractional == "float":
            return f"COALESCE(nanvl(CAST(CAST({c} AS FLOAT) AS DOUBLE), 0D), 0D)"
        return f"COALESCE(nanvl(CAST({c} AS DOUBLE), 0D), 0D)"
    return f"COALESCE(CAST({c} AS DOUBLE), 0D)"


class ClampUnitInterval(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Limit every slot of a vector column to [0, 1].

    Min-max scaling fitted on training rows maps unseen extremes outside
    [0, 1]; models such as multinomial Naive Bayes reject negative inputs.
    """

    @keyword_only
    def __init__(self, inputCol: str | None = None, outputCol: str | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), clamp_unit_interval(F.col(self.getInputCol()))
        )


@dataclass
class FeaturePlan:
    """What to prepare: the feature slots and how to clean and scale them."""

    schema: T.StructType
    slots: list[Slot]
    fractional: str = "double"
    scale: bool = True
    clamp: bool = True
    outlier_sql: str | None = None
    #: Text columns with too many values for the fitted model to hold.
    many_valued: frozenset[str] = frozenset()

    @property
    def output_col(self) -> str:
        """The vector column the pipeline ends with."""
        if not self.scale:
            return _RAW
        return _FEATURES if self.clamp else _SCALED

    @property
    def categorical(self) -> list[Slot]:
        return [s for s in self.slots if s.role == CATEGORICAL]

    def clean_stage(self) -> SQLTransformer:
        exprs = ", ".join(
            f"{_clean_sql(self.schema, s, self.fractional)} AS {s.work_col}" for s in self.slots
        )
        return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")

    def pipeline(self) -> Pipeline:
        stages: list = [self.clean_stage()]
        if self.outlier_sql:
            stages.append(SQLTransformer(statement=self.outlier_sql))
        cats = [s for s in self.categorical if s.source_column not in self.many_valued]
        many = [s for s in self.categorical if s.source_column in self.many_valued]
        if many:
            stages.append(DictionaryIndexer(inputCols=[s.work_col for s in many], outputCols=[s.indexed_col for s in many]))
        if cats:
            stages.append(
                StringIndexer(
                    inputCols=[s.work_col for s in cats],
                    outputCols=[s.indexed_col for s in cats],
                    stringOrderType="frequencyDesc",
                    handleInvalid="keep",
                )
            )
        inputs = [s.work_col if s.role == NUMERIC else s.indexed_col for s in self.slots]
        stages.append(VectorAssembler(inputCols=inputs, outputCol=_RAW, handleInvalid="error"))
        if self.scale:
            stages.append(MinMaxScaler(inputCol=_RAW, outputCol=_SCALED))
            if self.clamp:
                stages.append(ClampUnitInterval(inputCol=_SCALED, outputCol=_FEATURES))
        return Pipeline(stages=stages)


def label_pipeline(target: str) -> Pipeline:
    """Index the target's text values, most frequent class 0."""
    return Pipeline(
        stages=[
            SQLTransformer(
                statement=f"SELECT *, CAST({_sql_name(target)} AS STRING) AS {_LABEL_TEXT} FROM __THIS__"
            ),
            StringIndexer(
                inputCol=_LABEL_TEXT,
                outputCol=_LABEL,
                stringOrderType="frequencyDesc",
                handleInvalid="error",
            ),
        ]
    )


def many_valued_columns(df: DataFrame, columns: Sequence[str], limit: int) -> frozenset[str]:
    """The columns with more than about ``limit`` distinct values, from one cheap aggregate."""
    if not columns:
        return frozenset()
    row = df.agg(
        *[F.approx_count_distinct(qcol(c), 0.02).alias(f"d{i}") for i, c in enumerate(columns)]
    ).first()
    return frozenset(c for i, c in enumerate(columns) if row[f"d{i}"] > limit)


@dataclass
class PreparedFeatures:
    """Prepared rows plus the fitted state that produced them."""

    data: DataFrame
    slots: list[Slot]
    feature_model: PipelineModel
    label_model: PipelineModel | None
    labels: list[str] = field(default_factory=list)
    output_col: str = _FEATURES

    @property
    def feature_names(self) -> list[str]:
        return [s.feature for s in self.slots]

    @property
    def n_classes(self) -> int:
        return len(self.labels)

    def category_bins(self) -> int:
        """Largest category count of any feature that trees treat as categories, the unseen index included.

        Features indexed by a dictionary count as numbers.
        """
        counts = [
            len(labels) + 1
            for stage in self.feature_model.stages
            if stage.__class__.__name__ == "StringIndexerModel"
            for labels in stage.labelsArray
        ]
        return max(counts, default=0)

    def scaler_model(self):
        for stage in self.feature_model.stages:
            if stage.__class__.__name__ == "MinMaxScalerModel":
                return stage
        return None


def fit_feature_model(
    df: DataFrame,
    slots: list[Slot],
    fractional: str = "double",
    scale: bool = True,
    clamp: bool = True,
    treat_outliers: bool = False,
    max_categories: int = DEFAULT_MAX_CATEGORIES,
) -> tuple[PipelineModel, str]:
    """Fit cleaning, indexing, assembling and scaling on ``df``.

    Returns the fitted model and the name of its output vector column.
    """
    plan = FeaturePlan(df.schema, slots, fractional, scale, clamp)
    plan.many_valued = many_valued_columns(df, [s.source_column for s in plan.categorical], max_categories)
    if treat_outliers:
        from tabcompare.operators.clean import OutlierTreatment

        cleaned = plan.clean_stage().transform(df)
        numeric = [s.work_col for s in slots if s.role == NUMERIC]
        treatment = OutlierTreatment.fit(cleaned, numeric)
        plan.outlier_sql = treatment.sql_statement()
    model = plan.pipeline().fit(df)
    return model, plan.output_col


def prepare_features(
    df: DataFrame,
    target: str | None,
    features: Sequence[str] | None = None,
    *,
    split_col: str | None = None,
    fit_on: str = "train",
    fractional: str = "double",
    scale: bool = True,
    clamp: bool | None = None,
    treat_outliers: bool = False,
    keep: Sequence[str] = (),
    max_categories: int = DEFAULT_MAX_CATEGORIES,
) -> PreparedFeatures:
    """Clean, index, assemble and scale ``features``; index ``target`` as ``label``.

    The label index is fitted on all given rows (drop or fill null targets
    first). With ``split_col`` and ``fit_on="train"`` every feature stage is
    fitted on rows whose split is ``'train'`` only, and scaled values are
    clamped to [0, 1]; ``fit_on="all"`` fits on every row and does not clamp.
    Output columns: ``keep``, the split column if any, ``label`` (when a
    target is given) and ``features``.
    """
    if features is None:
        features = default_features(df.schema, target)
    slots = feature_slots(df.schema, features)
    if clamp is None:
        clamp = fit_on == "train" and split_col is not None
    fit_rows = df
    if split_col is not None and fit_on == "train":
        fit_rows = df.where(F.col(split_col) == "train")
    elif fit_on not in ("train", "all"):
        raise ValueError("fit_on must be 'train' or 'all'")
    feature_model, out_col = fit_feature_model(
        fit_rows, slots, fractional, scale, clamp, treat_outliers, max_categories
    )
    label_model = None
    labels: list[str] = []
    data = df
    if target is not None:
        label_model = label_pipeline(target).fit(df)
        labels = list(label_model.stages[-1].labels)
        data = label_model.transform(data)
    data = feature_model.transform(data)
    cols = [qcol(k) for k in keep]
    if split_col is not None and split_col not in keep:
        cols.append(qcol(split_col))
    if target is not None:
        cols.append(F.col(_LABEL).alias("label"))
    cols.append(F.col(out_col).alias("features"))
    return PreparedFeatures(data.select(*cols), slots, feature_model, label_model, labels, out_col)


def apply_preparation(prepared: PreparedFeatures, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Prepare new rows (a batch or a stream) with already fitted state."""
    out = prepared.feature_model.transform(df)
    return out.select(*[qcol(k) for k in keep], F.col(prepared.output_col).alias("features"))


def features_as_array(df: DataFrame, col: str = "features") -> DataFrame:
    """Replace a vector column with ``array<double>`` for plain tables and SQL."""
    return df.withColumn(col, vector_to_array(F.col(col)))


def scaler_bounds(prepared: PreparedFeatures) -> DataFrame:
    """The fitted min-max state: ``(slot, feature, minimum, maximum)``."""
    model = prepared.scaler_model()
    if model is None:
        raise ValueError("the preparation does not scale its features")
    lows, highs = model.originalMin.toArray(), model.originalMax.toArray()
    spark = prepared.data.sparkSession
    return spark.createDataFrame(
        [(s.index, s.feature, float(lows[s.index]), float(highs[s.index])) for s in prepared.slots],
        "slot int, feature string, minimum double, maximum double",
    )


def category_vocabulary(df: DataFrame, columns: Sequence[str], fill: str = "0") -> DataFrame:
    """Fitted category indexes as a table: ``(column_name, value, category_index, row_count)``.

    Nulls count as the text ``fill``; case, spaces and accents make values distinct.
    """
    long = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.coalesce(qcol(c).cast("string"), F.lit(fill)).alias("value"),
                    )
                    for c in columns
                ]
            )
        )
    )
    return ranked_values(long, "column_name").select(
        "column_name", "value", F.col("index").alias("category_index"), "row_count"
    )


def label_vocabulary(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Label values of each target as text with class index and row count:
    ``(target, value, label_index, row_count)``; nulls are not labels."""
    if not targets:
        return df.sparkSession.createDataFrame(
            [], "target string, value string, label_index double, row_count bigint"
        )
    long = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("target"), qcol(c).cast("string").alias("value"))
                    for c in targets
                ]
            )
        )
    ).where(F.col("value").isNotNull())
    return ranked_values(long, "target").select(
        "target", "value", F.col("index").alias("label_index"), "row_count"
    )


__all__ = [
    "ClampUnitInterval",
    "DEFAULT_MAX_CATEGORIES",
    "FeaturePlan",
    "PreparedFeatures",
    "Slot",
    "apply_preparation",
    "category_vocabulary",
    "default_features",
    "feature_slots",
    "features_as_array",
    "fit_feature_model",
    "label_pipeline",
    "label_vocabulary",
    "prepare_features",
    "scaler_bounds",
    "select_features",
    "slot_table",
]
