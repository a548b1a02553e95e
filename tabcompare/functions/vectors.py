"""Expressions over ML vectors that stay in the JVM."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp_unit_interval(vector: Column) -> Column:
    """The vector with every slot limited to [0, 1]."""
    arr = vector_to_array(vector)
    return array_to_vector(F.transform(arr, lambda x: F.greatest(F.lit(0.0), F.least(F.lit(1.0), x))))
