"""Cleaning: casts by type, constant fills, and outlier treatment of skewed columns.

Each step is one projection over all columns, so the plan does not grow with
the column count and Catalyst collapses consecutive steps into one stage.
Outlier treatment learns per-column skewness and exact quantile bounds with
two aggregates, then applies them as literal expressions (its fitted state is
one row per column, so it is small by construction).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcompare.functions.columns import is_fractional, is_integral, qcol
from tabcompare.operators.profile import exact_quantiles, skewness_profile

# Largest argument whose exponential is still a finite double.
EXP_LIMIT = 709.0


def _coerced(name: str, dtype: T.DataType, fractional: str) -> Column:
    c = qcol(name)
    if is_fractional(dtype):
        if fractional == "double":
            return c.cast("double").alias(name)
        if fractional == "float":
            return c.cast("float").alias(name)
        if fractional == "int":
            # Drop the fraction toward zero; NaN, infinities and values outside
            # the 32-bit range become null.
            return F.expr(f"try_cast(`{name.replace('`', '``')}` as int)").alias(name)
        raise ValueError(f"fractional must be 'double', 'float' or 'int', not {fractional!r}")
    if isinstance(dtype, T.BooleanType):
        return c.cast("int").alias(name)
    return c.alias(name)


def coerce_types(df: DataFrame, fractional: str = "double") -> DataFrame:
    """Cast every column in place so that features are numeric or text.

    Integers stay as they are; double, float and decimal become ``fractional``
    (``"double"`` keeps the value, ``"float"`` narrows it, ``"int"`` truncates
    toward zero with null for NaN and out-of-range values); booleans become 1/0;
    strings, dates and timestamps are unchanged. Nulls stay null.
    """
    return df.select(*[_coerced(f.name, f.dataType, fractional) for f in df.schema.fields])


def _filled(name: str, dtype: T.DataType, numeric: float, string: str) -> Column:
    c = qcol(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.coalesce(F.nanvl(c, F.lit(numeric).cast(dtype)), F.lit(numeric).cast(dtype)).alias(name)
    if is_integral(dtype) or isinstance(dtype, T.DecimalType):
        return F.coalesce(c, F.lit(numeric).cast(dtype)).alias(name)
    if isinstance(dtype, T.BooleanType):
        return F.coalesce(c, F.lit(bool(numeric))).alias(name)
    if isinstance(dtype, T.StringType):
        return F.coalesce(c, F.lit(string)).alias(name)
    return c.alias(name)


def fill_nulls(
    df: DataFrame, numeric: float = 0, string: str = "0", exclude: Sequence[str] = ()
) -> DataFrame:
    """Replace nulls with a constant by type: ``numeric`` in numeric columns (NaN
    too), ``string`` in text columns. Dates, timestamps and ``exclude`` columns
    are unchanged."""
    return df.select(
        *[
            qcol(f.name) if f.name in exclude else _filled(f.name, f.dataType, numeric, string)
            for f in df.schema.fields
        ]
    )


def clip(value: Column, lower: float, upper: float) -> Column:
    """Raise values below ``lower`` to it and lower values above ``upper`` to it; null stays null."""
    return F.when(value < F.lit(lower), F.lit(lower)).when(value > F.lit(upper), F.lit(upper)).otherwise(value)


def _bounds_dict(bounds: DataFrame | dict) -> dict[str, tuple[float, float]]:
    if isinstance(bounds, dict):
        return {k: (float(v[0]), float(v[1])) for k, v in bounds.items()}
    # One row per column: small by construction.
    return {r["column_name"]: (r["lower"], r["upper"]) for r in bounds.collect()}


def winsorize(df: DataFrame, bounds: DataFrame | dict, keep: Sequence[str] = ()) -> DataFrame:
    """Clip each bounded column to its ``(lower, upper)``, as double.

    ``bounds`` is a ``(column_name, lower, upper)`` table or a dict. Returns the
    ``keep`` columns followed by the clipped columns.
    """
    b = _bounds_dict(bounds)
    return df.select(
        *[qcol(k) for k in keep],
        *[clip(qcol(c).cast("double"), lo, hi).alias(c) for c, (lo, hi) in b.items()],
    )


def right_skew_log(df: DataFrame, bounds: DataFrame | dict, keep: Sequence[str] = ()) -> DataFrame:
    """Replace each bounded column with ln(clipped value + 1)."""
    b = _bounds_dict(bounds)
    return df.select(
        *[qcol(k) for k in keep],
        *[F.log1p(clip(qcol(c).cast("double"), lo, hi)).alias(c) for c, (lo, hi) in b.items()],
    )


def left_skew_exp(df: DataFrame, bounds: DataFrame | dict, keep: Sequence[str] = ()) -> DataFrame:
    """Replace each bounded column with e raised to the clipped value."""
    b = _bounds_dict(bounds)
    return df.select(
        *[qcol(k) for k in keep],
        *[F.exp(clip(qcol(c).cast("double"), lo, hi)).alias(c) for c, (lo, hi) in b.items()],
    )


def outlier_report(
    df: DataFrame, columns: Sequence[str], threshold: float = 1.0
) -> DataFrame:
    """Per column: skewness, exact 1%/99% bounds and the treatment that applies.

    ``log`` for skewness above ``threshold`` when the lower bound is above −1
    (so the log is defined), ``exp`` for skewness below ``-threshold`` when the
    upper bound is at most 709 (so the result is finite), ``clip`` for other
    skewed columns, ``none`` otherwise, including a constant column.
    Columns are used as given; fill nulls first.
    """
    skews = skewness_profile(df, columns, threshold).select("column_name", "skewness")
    bounds = exact_quantiles(df, columns, (0.01, 0.99))
    s, lo, hi = F.col("skewness"), F.col("lower"), F.col("upper")
    treatment = (
        F.when((s > threshold) & (lo > -1), "log")
        .when((s < -threshold) & (hi <= EXP_LIMIT), "exp")
        .when((s > threshold) | (s < -threshold), "clip")
        .otherwise("none")
    )
    order = {c: i for i, c in enumerate(columns)}
    position = F.element_at(F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))]), F.col("column_name"))
    return (
        skews.join(bounds, "column_name")
        .select("column_name", "skewness", "lower", "upper", treatment.alias("treatment"))
        .orderBy(position)
    )


@dataclass(frozen=True)
class OutlierTreatment:
    """Fitted outlier treatment: per column, the transform and its clipping bounds."""

    steps: tuple[tuple[str, str, float, float], ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], threshold: float = 1.0) -> "OutlierTreatment":
        # One row per column: small by construction.
        rows = outlier_report(df, columns, threshold).collect()
        return cls(
            tuple(
                (r["column_name"], r["treatment"], float(r["lower"]), float(r["upper"]))
                for r in rows
            )
        )

    def expression(self, name: str) -> Column:
        for column, treatment, lo, hi in self.steps:
            if column == name:
                v = qcol(name).cast("double")
                if treatment == "log":
                    return F.log1p(clip(v, lo, hi)).alias(name)
                if treatment == "exp":
                    return F.exp(clip(v, lo, hi)).alias(name)
                if treatment == "clip":
                    return clip(v, lo, hi).alias(name)
                return v.alias(name)
        return qcol(name)

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the treatment in one projection; other columns pass through."""
        return df.select(*[self.expression(c) for c in df.columns])

    def sql_statement(self) -> str:
        """The treatment as a ``SQLTransformer`` statement that keeps all other columns, for use in a pipeline."""
        names, parts = [], []
        for column, treatment, lo, hi in self.steps:
            c = "`" + column.replace("`", "``") + "`"
            clipped = (
                f"CASE WHEN CAST({c} AS DOUBLE) < {lo!r}D THEN {lo!r}D "
                f"WHEN CAST({c} AS DOUBLE) > {hi!r}D THEN {hi!r}D ELSE CAST({c} AS DOUBLE) END"
            )
            treated = {"log": f"log1p({clipped})", "exp": f"exp({clipped})", "clip": clipped}.get(treatment)
            if treated:
                names.append(c)
                parts.append(f", {treated} AS {c}")
        return f"SELECT *{f' EXCEPT ({chr(44).join(names)})' if names else ''}{''.join(parts)} FROM __THIS__"


def treat_outliers(
    df: DataFrame, columns: Sequence[str], threshold: float = 1.0, keep: Sequence[str] = ()
) -> DataFrame:
    """Clip and transform only the skewed columns: log for right skew, exp for
    left skew (clip only where the transform is undefined or overflows); other
    columns are neither clipped nor changed. Returns ``keep`` plus the columns
    as double."""
    fitted = OutlierTreatment.fit(df, columns, threshold)
    return df.select(
        *[qcol(k) for k in keep],
        *[fitted.expression(c).cast("double").alias(c) for c in columns],
    )


def latest_records(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the largest ``order_col`` (exact copies
    collapse to one). ``max_by`` is a mergeable aggregate, so each task keeps
    one candidate per key before the shuffle, however many rows a key has."""
    others = [c for c in df.columns if c != key]
    # A row without an order value comes before all others, but counts if there is no other.
    order = F.struct(qcol(order_col).isNotNull(), qcol(order_col))
    latest = F.max_by(F.struct(*[qcol(c) for c in others]), order)
    return df.groupBy(qcol(key)).agg(latest.alias("__latest")).select(qcol(key), "__latest.*")
