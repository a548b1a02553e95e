"""Jobs over the passenger trip table: profiles, cleaning, encoding and splits.

Each job takes the folder holding the tables and returns a DataFrame. The
label is ``survived``; the default features are the passenger's class, age,
relatives aboard, fare, account balance, membership, sex, port and cabin type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcompare.operators import clean, features, profile, split
from tabcompare.operators.dictionary import DictionaryIndexer
from tabcompare.sources.tables import read_table
from tabcompare.workspace import work_path

TARGET = "survived"
KEY = "passenger_id"

# Default features of a survival model, in the order a settings run lists them.
FEATURES = [
    "ticket_class",
    "age",
    "siblings_spouses",
    "parents_children",
    "fare",
    "account_balance",
    "is_member",
    "sex",
    "embarked",
    "cabin_type",
]

# Numeric columns whose distribution is profiled for outlier treatment.
PROFILED_NUMERIC = [
    "ticket_class",
    "age",
    "siblings_spouses",
    "parents_children",
    "fare",
    "account_balance",
    "loyalty_points",
    "onboard_credit",
    "cabin_area_m2",
]

# Numeric features (booleans as 0/1) checked for minimums and outliers.
NUMERIC_FEATURES = [
    "ticket_class",
    "age",
    "siblings_spouses",
    "parents_children",
    "fare",
    "account_balance",
    "is_member",
]

STRING_FEATURES = ["sex", "embarked", "cabin_type"]
VOCABULARY_COLUMNS = ["sex", "embarked", "cabin_type", "user_residence"]
HIGH_CARDINALITY_LIMIT = 1000


def passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "passengers")


def cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers cast by type and filled: null and NaN → 0, text null → '0'."""
    return clean.fill_nulls(clean.coerce_types(passengers(spark, base_dir)))


def labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers with a known survival label; repeats are kept."""
    return passengers(spark, base_dir).where(F.col(TARGET).isNotNull())


def schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each column will be treated as a feature: numeric, categorical or unsupported."""
    return profile.schema_profile(passengers(spark, base_dir))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null count and share of every column with nulls, before any cleaning."""
    return profile.null_profile(passengers(spark, base_dir))


def quantile_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 1% and 99% quantiles of the numeric columns after filling."""
    return profile.quantile_bounds(cleaned(spark, base_dir), PROFILED_NUMERIC)


def quantile_bounds_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 1% and 99% quantiles of the numeric columns after filling."""
    return profile.quantile_bounds(cleaned(spark, base_dir), PROFILED_NUMERIC, rel_error=0)


def skewness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population skewness and direction of the numeric columns after filling."""
    return profile.skewness_profile(cleaned(spark, base_dir), PROFILED_NUMERIC)


def column_minimums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum of each numeric feature after cleaning."""
    return profile.column_minimums(cleaned(spark, base_dir), NUMERIC_FEATURES)


def negative_value_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest numeric feature value and whether it bars Naive Bayes on unscaled data."""
    return profile.negative_value_check(cleaned(spark, base_dir), NUMERIC_FEATURES)


def coerce_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every column cast by type: fractions to double, booleans to 0/1."""
    return clean.coerce_types(passengers(spark, base_dir))


def coerce_types_truncating(spark: SparkSession, base_dir: str) -> DataFrame:
    """The truncating cast: fractional columns to 32-bit integers toward zero."""
    return clean.coerce_types(passengers(spark, base_dir), fractional="int")


def fill_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cast table with nulls replaced by 0 or '0' by type, the target included."""
    return cleaned(spark, base_dir)


def winsorize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric columns clipped to their exact 1% and 99% quantiles."""
    df = cleaned(spark, base_dir)
    bounds = profile.exact_quantiles(df, PROFILED_NUMERIC)
    return clean.winsorize(df, bounds, keep=[KEY]).select(KEY, *PROFILED_NUMERIC)


def right_skew_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The right-skewed fare, clipped to its exact 1%/99% quantiles, as ln(fare + 1)."""
    df = cleaned(spark, base_dir)
    bounds = profile.exact_quantiles(df, ["fare"])
    return clean.right_skew_log(df, bounds, keep=[KEY])


def treat_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the skewed numeric features clipped and transformed (log or exp)."""
    return clean.treat_outliers(cleaned(spark, base_dir), NUMERIC_FEATURES, keep=[KEY])


def outlier_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per numeric feature: skewness, clipping bounds and the treatment that applies."""
    return clean.outlier_report(cleaned(spark, base_dir), NUMERIC_FEATURES)


def select_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The slot order of the feature vector for the default features."""
    df = passengers(spark, base_dir)
    return features.slot_table(spark, features.feature_slots(df.schema, FEATURES))


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per column: type, role, nulls, distinct values, minimum and skewness."""
    return profile.table_profile(passengers(spark, base_dir))


def index_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """The survival label as a class index, most frequent class 0."""
    df = labelled(spark, base_dir).select(KEY, TARGET)
    model = features.label_pipeline(TARGET).fit(df)
    return model.transform(df).select(KEY, TARGET, F.col("__tc_label").alias("label"))


def index_categoricals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each string feature as a frequency rank over all rows, most frequent value 0."""
    df = passengers(spark, base_dir).select(
        KEY, *[F.coalesce(F.col(c), F.lit("0")).alias(c) for c in STRING_FEATURES]
    )
    indexer = DictionaryIndexer(inputCols=STRING_FEATURES, outputCols=[f"{c}_num" for c in STRING_FEATURES])
    return indexer.fit(df).transform(df).select(KEY, *[f"{c}_num" for c in STRING_FEATURES])


def category_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category indexes and row counts of each string column, as a table."""
    return features.category_vocabulary(passengers(spark, base_dir), VOCABULARY_COLUMNS)


def category_vocabulary_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """The category indexes a model uses: string features ranked on the training split only."""
    train = hash_split_rows(spark, base_dir).where(F.col("split") == split.TRAIN)
    return features.category_vocabulary(train, STRING_FEATURES)


def _prepared_all_rows(spark: SparkSession, base_dir: str, scale: bool) -> features.PreparedFeatures:
    df = passengers(spark, base_dir)
    return features.prepare_features(df, None, FEATURES, scale=scale, clamp=False, keep=[KEY])


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned, indexed features of every row packed into one unscaled vector."""
    return features.features_as_array(_prepared_all_rows(spark, base_dir, scale=False).data)


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """The assembled vectors with every slot rescaled to [0, 1] over all rows."""
    return features.features_as_array(_prepared_all_rows(spark, base_dir, scale=True).data)


def scaler_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted minimum and maximum of each slot."""
    return features.scaler_bounds(_prepared_all_rows(spark, base_dir, scale=True))


def hash_split_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return split.hash_split(labelled(spark, base_dir), KEY)


def prepare_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows prepared for training with every step fitted on the training split."""
    prepared = features.prepare_features(
        hash_split_rows(spark, base_dir), TARGET, FEATURES, split_col="split", keep=[KEY]
    )
    return features.features_as_array(prepared.data).select(KEY, "split", "label", "features")


def training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """All labelled rows as ``(passenger_id, label, features)``, prepared with state fitted on all of them."""
    prepared = features.prepare_features(labelled(spark, base_dir), TARGET, FEATURES, keep=[KEY])
    return features.features_as_array(prepared.data)


def write_training_table(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Write the training table as Parquet at ``path``; returns the written table."""
    training_table(spark, base_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def prepare_training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written training table of label and scaled features, keeping the row id."""
    return write_training_table(spark, base_dir, work_path(spark, "training-table"))


def preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five rows of the training table in a repeatable order."""
    return split.preview(training_table(spark, base_dir), 5, order_by=[KEY, "label", "features"])


def distinct_counts_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct values per column, to spot keys and free text cheaply."""
    return profile.distinct_counts_approx(passengers(spark, base_dir))


def high_cardinality_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """String columns with too many distinct values to index as categories."""
    return profile.high_cardinality_columns(passengers(spark, base_dir), HIGH_CARDINALITY_LIMIT)


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded random 70/30 split of the labelled rows."""
    return split.random_split(labelled(spark, base_dir), seed=42).select(KEY, "recorded_at", "split")


def hash_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeatable 70/30 split of the labelled rows by a hash of the passenger id."""
    return hash_split_rows(spark, base_dir).select(KEY, "bucket", "split")


def fold_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four cross-validation folds of the training split, by key."""
    train = hash_split_rows(spark, base_dir).where(F.col("split") == split.TRAIN)
    return split.fold_assignment(train, KEY).select(KEY, "fold")


def split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per split and label value of the hash split."""
    return split.split_summary(hash_split_rows(spark, base_dir), TARGET)


def latest_passenger_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each passenger's latest record: repeats and re-recorded ids collapse to the
    row with the latest ``recorded_at`` (rows equal in id and time are copies)."""
    return clean.latest_records(passengers(spark, base_dir), KEY, "recorded_at")


def passenger_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many rows are exact copies and how many passengers were re-recorded."""
    return profile.repeat_profile(passengers(spark, base_dir), KEY, "recorded_at")


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of each label value and the majority rate to beat."""
    return split.class_balance(passengers(spark, base_dir), TARGET)

