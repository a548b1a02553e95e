"""Table profiles: how columns will be treated, nulls, quantiles, skew and minimums.

Every profile is computed with one aggregate over all requested columns (plus,
where needed, one grouped pass), so the number of Spark jobs does not grow with
the number of columns. Results stay lazy DataFrames: a one-row aggregate is
turned into one row per column with ``inline`` rather than on the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcompare.functions.columns import (
    CATEGORICAL,
    NUMERIC,
    column_role,
    is_fractional,
    qcol,
    sql_type_name,
)
from tabcompare.functions.ordering import ordered_running_total


def _per_column(one_row: DataFrame, columns: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """Turn a one-row aggregate with columns ``<field><i>`` into one row per column."""
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(name).alias("column_name"),
            *[F.col(f"{prefix}{i}").alias(out) for out, prefix in fields.items()],
        )
        for i, name in enumerate(columns)
    ]
    keep = [c for c in one_row.columns if c.startswith("__")]
    return one_row.select(*keep, F.inline(F.array(*structs)))


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, column_name, data_type and feature role."""
    rows = [
        (i + 1, f.name, sql_type_name(f.dataType), column_role(f.dataType))
        for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, role string"
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and percentage of each column that has nulls (NaN is a value).

    One aggregate counts the rows and every column's nulls together.
    """
    columns = df.columns
    if not columns:
        return df.sparkSession.createDataFrame(
            [], "column_name string, null_count bigint, null_percent double"
        )
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(qcol(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)],
    )
    return (
        _per_column(agg, columns, {"null_count": "n"})
        .where(F.col("null_count") > 0)
        .select(
            "column_name",
            F.col("null_count").cast("bigint").alias("null_count"),
            (F.lit(100.0) * F.col("null_count") / F.col("__rows")).alias("null_percent"),
        )
    )


def numeric_value(df: DataFrame, name: str) -> Column:
    """A numeric or boolean column as double (booleans as 0/1)."""
    c = qcol(name)
    if isinstance(df.schema[name].dataType, T.BooleanType):
        return c.cast("int").cast("double")
    return c.cast("double")


def filled_value(df: DataFrame, name: str) -> Column:
    """A numeric column as double with null and NaN replaced by 0."""
    v = numeric_value(df, name)
    if is_fractional(df.schema[name].dataType):
        v = F.nanvl(v, F.lit(0.0))
    return F.coalesce(v, F.lit(0.0))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if column_role(f.dataType) == NUMERIC and f.name not in exclude
    ]


def quantile_bounds(
    df: DataFrame,
    columns: Sequence[str],
    probs: tuple[float, float] = (0.01, 0.99),
    rel_error: float = 0.0001,
) -> DataFrame:
    """Low and high quantile of each column: ``(column_name, lower, upper)``.

    With ``rel_error > 0`` one ``percentile_approx`` aggregate covers all
    columns; the returned values occur in the column and their rank is within
    ``rel_error × n`` of the exact rank. ``rel_error = 0`` gives the exact
    ``ceil(p × n)``-th smallest values (see :func:`exact_quantiles`).
    Columns are used as given: fill them first to count nulls as values.
    """
    if rel_error == 0:
        return exact_quantiles(df, columns, probs)
    accuracy = max(1, int(math.ceil(1.0 / rel_error)))
    agg = df.agg(
        *[
            F.percentile_approx(numeric_value(df, c), list(probs), accuracy).alias(f"q{i}")
            for i, c in enumerate(columns)
        ]
    )
    return _per_column(agg, columns, {"q": "q"}).select(
        "column_name",
        F.col("q")[0].alias("lower"),
        F.col("q")[1].alias("upper"),
    )


def _rank(p: float, n: int) -> int:
    """ceil(p × n), at least 1, with p taken as the decimal it is written as."""
    return max(1, math.ceil(Fraction(repr(p)) * n))


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probs: tuple[float, ...] = (0.01, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Exact quantiles: for each column and p, the ``ceil(p × n)``-th smallest
    non-null value, with n the column's non-null count. Returns
    ``(column_name, lower, upper)`` for two probabilities, null for a column without values.

    Values are selected, not sorted. A sketch gives two values between which each quantile
    must lie, a second aggregate counts the rows below and between them, and only values
    strictly between different bounds are shuffled and ranked: about 8 of ``accuracy`` rows.
    """
    values = [numeric_value(df, c) for c in columns]
    margin = 4 / accuracy
    ends = [min(max(p + side * margin, 0.0), 1.0) for p in probs for side in (-1, 1)]
    sketch = df.agg(
        *[F.count(v).alias(f"n{i}") for i, v in enumerate(values)],
        *[F.percentile_approx(v, ends, accuracy).alias(f"q{i}") for i, v in enumerate(values)],
    ).first()
    wanted = {
        (i, j): (_rank(p, sketch[f"n{i}"]), *sketch[f"q{i}"][2 * j : 2 * j + 2])
        for i in range(len(columns)) if sketch[f"n{i}"]
        for j, p in enumerate(probs)
    }
    found: dict[tuple[int, int], float] = {}
    if wanted:
        counts = df.agg(
            *[F.count_if(values[i] < F.lit(low)).alias(f"b{i}_{j}") for (i, j), (_, low, _) in wanted.items()],
            *[F.count_if(values[i] <= F.lit(high)).alias(f"u{i}_{j}") for (i, j), (_, _, high) in wanted.items()],
        ).first()
        inside = []
        for (i, j), (k, low, high) in wanted.items():
            below, up_to = counts[f"b{i}_{j}"], counts[f"u{i}_{j}"]
            if below < k <= up_to and low == high:
                found[i, j] = low
                continue
            if not below < k <= up_to:
                # The sketch was further off than it promises: rank the whole column.
                low, high, below = None, None, 0
            between = values[i].isNotNull() if low is None else values[i].between(low, high)
            inside.append(F.struct(*[F.lit(x).alias(n) for x, n in ((i, "i"), (j, "j"), (k - below, "k"))], F.when(between, values[i]).alias("value")))
        if inside:
            ranked = ordered_running_total(
                df.select(F.inline(F.array(*inside))).where(F.col("value").isNotNull())
                .groupBy("i", "j", "k", "value").agg(F.count(F.lit(1)).alias("rows")),
                ["i", "j", "k"], [F.col("value")], F.col("rows"), out_col="rank",
            )
            # One row for each column and probability.
            for r in ranked.where((F.col("rank") >= F.col("k")) & (F.col("rank") - F.col("rows") < F.col("k"))).collect():
                found[r["i"], r["j"]] = r["value"]
    names = ["lower", "upper"] if len(probs) == 2 else [f"p{j}" for j in range(len(probs))]
    return df.sparkSession.createDataFrame(
        [(c, *[found.get((i, j)) for j in range(len(probs))]) for i, c in enumerate(columns)],
        ", ".join(["column_name string", *[f"{name} double" for name in names]]),
    )


def skew_direction(skewness: Column, threshold: float = 1.0) -> Column:
    return (
        F.when(skewness > threshold, "right")
        .when(skewness < -threshold, "left")
        .otherwise("none")
    )


def _skewness(df: DataFrame, values: Sequence[Column]) -> DataFrame:
    """One row with the population skewness ``s<i>`` of each value.

    The moments are taken around the mean, found by a first aggregate, so numbers that
    are large beside their spread keep their digits. Each task sums its own part.
    """
    named = df.select(*[v.alias(f"v{i}") for i, v in enumerate(values)])
    means = named.agg(*[F.avg(f"v{i}").alias(f"p{i}") for i in range(len(values))])
    away = [F.col(f"v{i}") - F.col(f"p{i}") for i in range(len(values))]
    # The means are a single row.
    sums = named.join(F.broadcast(means)).agg(
        *[
            column
            for i, d in enumerate(away)
            for column in (
                F.avg(d).alias(f"a{i}"),
                F.avg(d * d).alias(f"b{i}"),
                F.avg(d * d * d).alias(f"c{i}"),
                (F.min(f"v{i}") < F.max(f"v{i}")).alias(f"varies{i}"),
            )
        ]
    )

    def skewness(i: int) -> Column:
        # The rounded mean is off by a little, which a (nearly 0) puts right.
        a, b, c = F.col(f"a{i}"), F.col(f"b{i}"), F.col(f"c{i}")
        return F.when(F.col(f"varies{i}"), F.try_divide(c - 3 * a * b + 2 * a * a * a, F.pow(b - a * a, F.lit(1.5))))

    return sums.select(*[skewness(i).alias(f"s{i}") for i in range(len(values))])


def skewness_profile(df: DataFrame, columns: Sequence[str], threshold: float = 1.0) -> DataFrame:
    """Population skewness (m3 / m2^1.5) of each column and its direction.

    ``right`` above ``threshold``, ``left`` below ``-threshold``, else ``none``;
    a constant column has null skewness and direction ``none``.
    """
    agg = _skewness(df, [numeric_value(df, c) for c in columns])
    return _per_column(agg, columns, {"skewness": "s"}).select(
        "column_name", "skewness", skew_direction(F.col("skewness"), threshold).alias("direction")
    )


def column_minimums(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Minimum of each column as double: ``(column_name, minimum)``."""
    agg = df.agg(*[F.min(numeric_value(df, c)).alias(f"m{i}") for i, c in enumerate(columns)])
    return _per_column(agg, columns, {"minimum": "m"}).select("column_name", "minimum")


def negative_value_check(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Smallest of the column minimums and whether it is negative.

    Negative values bar multinomial Naive Bayes unless the features are
    rescaled. With no columns the minimum is null and ``has_negative`` false.
    """
    if not columns:
        return df.sparkSession.createDataFrame(
            [(None, False)], "global_minimum double, has_negative boolean"
        )
    agg = df.agg(*[F.min(numeric_value(df, c)).alias(f"m{i}") for i, c in enumerate(columns)])
    smallest = F.array_min(F.array(*[F.col(f"m{i}") for i in range(len(columns))]))
    return agg.select(
        smallest.alias("global_minimum"),
        F.coalesce(smallest < 0, F.lit(False)).alias("has_negative"),
    )


def class_count(df: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Number of distinct non-null values of each label column, compared as text."""
    if not label_cols:
        return df.sparkSession.createDataFrame([], "target string, n_classes bigint")
    agg = df.agg(
        *[
            F.count_distinct(qcol(c).cast("string")).alias(f"k{i}")
            for i, c in enumerate(label_cols)
        ]
    )
    return _per_column(agg, label_cols, {"n_classes": "k"}).select(
        F.col("column_name").alias("target"), F.col("n_classes").cast("bigint")
    )


def _as_text_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (column, non-null value as text)."""
    return df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), qcol(c).cast("string").alias("value"))
                    for c in columns
                ]
            )
        )
    ).where(F.col("value").isNotNull())


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact count of distinct non-null values per column, compared as text.

    The (column, value) pairs are de-duplicated with a partial aggregate before
    the shuffle, so hot values cost one row per task.
    """
    return (
        _as_text_long(df, columns)
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_count"))
    )


def distinct_counts_approx(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct non-null values per column, compared as text (HyperLogLog++).

    Values are unpivoted to (column, text) pairs and grouped by column, so one
    small sketch per column is merged across tasks whatever the column count.
    A column without values, also of an empty table, has 0.
    """
    names = [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("value")) for c in df.columns]
    return (
        _as_text_long(df, df.columns)
        .unionByName(df.sparkSession.range(1).select(F.inline(F.array(*names))))
        .groupBy("column_name")
        .agg(F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct"))
    )


def high_cardinality_columns(
    df: DataFrame, limit: int = 1000, columns: Sequence[str] | None = None
) -> DataFrame:
    """String columns with more than ``limit`` distinct values: too many to index."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if column_role(f.dataType) == CATEGORICAL]
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, distinct_count bigint")
    return distinct_counts(df, columns).where(F.col("distinct_count") > limit)


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: type, role, nulls, distinct values, minimum and skewness.

    Nulls and minimums come from one aggregate over all columns, skewness from
    two over the numeric ones. Only the distinct counts need each value on a row
    of its own. An empty table has a row for every column, too.
    """
    fields = df.schema.fields
    numeric = [f.name for f in fields if column_role(f.dataType) == NUMERIC]

    def smallest(field: T.StructField) -> Column:
        if field.name not in numeric:
            return F.lit(None).cast("double")
        value = numeric_value(df, field.name)
        return F.min(F.when(~F.isnan(value), value) if is_fractional(field.dataType) else value)

    counted = df.agg(
        *[F.count_if(qcol(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)],
        *[smallest(f).alias(f"m{i}") for i, f in enumerate(fields)],
    )
    stats = _per_column(counted, df.columns, {"null_count": "n", "minimum": "m"}).drop("position")
    if numeric:
        skews = _per_column(_skewness(df, [filled_value(df, c) for c in numeric]), numeric, {"skewness": "s"}).drop("position")
        stats = stats.join(skews, "column_name", "left")
    else:
        stats = stats.withColumn("skewness", F.lit(None).cast("double"))
    distinct = distinct_counts(df, df.columns)
    # One row per column: small by construction.
    kinds = df.sparkSession.createDataFrame(
        [
            (i, f.name, sql_type_name(f.dataType), column_role(f.dataType))
            for i, f in enumerate(fields)
        ],
        "position int, column_name string, data_type string, role string",
    )
    return (
        F.broadcast(kinds)
        .join(stats, "column_name")
        .join(distinct, "column_name", "left")
        .select(
            "position",
            "column_name",
            "data_type",
            "role",
            "null_count",
            F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
            "minimum",
            "skewness",
        )
        .orderBy("position")
        .drop("position")
    )


def repeat_profile(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """How often rows repeat: ``(rows, distinct_keys, copy_rows, rerecorded_keys)``.

    ``copy_rows`` counts rows beyond the first of each (key, version) pair;
    ``rerecorded_keys`` counts keys recorded under more than one version. Two
    grouped passes with partial aggregation, so a hot key costs one row per task.
    """
    versions = df.groupBy(qcol(key), qcol(version_col)).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(qcol(key)).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        (F.sum("n") - F.sum("versions")).cast("bigint").alias("copy_rows"),
        F.count_if(F.col("versions") > 1).cast("bigint").alias("rerecorded_keys"),
    )


def unfamiliar_values(known: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How far new rows go beyond known ones: ``(feature, new_rows, missing, outside, outside_pct)``.

    A number is outside below the least or above the greatest known one, a text if no known
    row has exactly it. Missing values and NaN count as 0 or ``"0"``, and also in ``missing``.
    """
    text = [c for c in columns if column_role(known.schema[c].dataType) == CATEGORICAL]
    numbers = [c for c in columns if c not in text]

    def absent(name: str) -> Column:
        value = qcol(name)
        return value.isNull() | F.isnan(value) if is_fractional(new.schema[name].dataType) else value.isNull()

    counted = [F.count(F.lit(1)).alias("__rows"), *[F.count_if(absent(c)).alias(f"m{i}") for i, c in enumerate(columns)]]
    if numbers:
        ends = known.agg(*[f(filled_value(known, c)).alias(f"{n}{i}") for i, c in enumerate(numbers) for n, f in (("a", F.min), ("b", F.max))]).first()
        for i, c in enumerate(numbers):
            inside = filled_value(new, c).between(F.lit(ends[f"a{i}"]), F.lit(ends[f"b{i}"]))
            counted.append(F.count_if(~F.coalesce(inside, F.lit(False))).alias(f"o{columns.index(c)}"))
    one_row = new.agg(*counted).withColumns({f"o{columns.index(c)}": F.lit(None).cast("bigint") for c in text})
    found = _per_column(one_row, columns, {"missing": "m", "outside": "o"})

    def values(df: DataFrame) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("column_name"), F.coalesce(qcol(c).cast("string"), F.lit("0")).alias("value")) for c in text]
        return df.select(F.inline(F.array(*pairs))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))

    if text:
        strange = values(new).join(values(known), ["column_name", "value"], "left_anti").groupBy("column_name").agg(F.sum("n").alias("__strange"))
        found = found.join(strange, "column_name", "left").withColumn("outside", F.coalesce("outside", "__strange", F.lit(0)))
    return found.select(
        F.col("column_name").alias("feature"), F.col("__rows").alias("new_rows"), "missing", "outside",
        F.try_divide(F.lit(100.0) * F.col("outside"), F.col("__rows")).alias("outside_pct"),
    )
