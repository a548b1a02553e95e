"""Column expressions and small DataFrame building blocks shared by operators."""

from tabcompare.functions.columns import (
    CATEGORICAL,
    NUMERIC,
    UNSUPPORTED,
    column_role,
    qcol,
    sql_type_name,
)
from tabcompare.functions.hashing import md5_bucket
from tabcompare.functions.ordering import ordered_running_total
from tabcompare.functions.scores import format_score, percent
from tabcompare.functions.vectors import clamp_unit_interval

__all__ = [
    "CATEGORICAL",
    "NUMERIC",
    "UNSUPPORTED",
    "clamp_unit_interval",
    "column_role",
    "format_score",
    "md5_bucket",
    "ordered_running_total",
    "percent",
    "qcol",
    "sql_type_name",
]
