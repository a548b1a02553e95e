"""Column names, types and the role each type plays as a model feature."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = "numeric"
CATEGORICAL = "categorical"
UNSUPPORTED = "unsupported"


def qcol(name: str) -> Column:
    """A column reference that treats dots and other characters literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def sql_type_name(dtype: T.DataType) -> str:
    """Lower-case SQL name of a type: bigint, int, decimal(9,2), timestamp_ntz, ..."""
    return dtype.simpleString()


def column_role(dtype: T.DataType) -> str:
    """How a column of this type enters a feature vector.

    Integers, floating point, decimals and booleans are numeric; strings are
    categorical; dates, timestamps and nested types are unsupported.
    """
    if isinstance(dtype, (T.NumericType, T.BooleanType)):
        return NUMERIC
    if isinstance(dtype, T.StringType):
        return CATEGORICAL
    return UNSUPPORTED


def is_fractional(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType))


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
