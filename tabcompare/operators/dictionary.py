"""Category indexes from a written dictionary, for text columns with any number of values.

The dictionary is a table of the values of each column, ranked by falling row count with
ties in ascending text. Rows find their index by a join, so no process holds all values.
A few values usually make up most rows: the first ones of every column are sent to all
tasks, and only rows with another value are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcompare.functions.columns import qcol
from tabcompare.functions.ordering import ordered_running_total
from tabcompare.workspace import work_path

#: Values of a column that every task holds, and the most characters one of them has.
COMMON_VALUES = 1000
COMMON_CHARS = 1000
#: Rows with a common value spread over this many keys that match nothing.
SPREAD = 1000


def ranked_values(long: DataFrame, group_col: str) -> DataFrame:
    """Rank (group, value) pairs by falling row count, ties by ascending value."""
    counts = long.groupBy(group_col, "value").agg(F.count(F.lit(1)).alias("row_count"))
    ranked = ordered_running_total(
        counts,
        [group_col],
        [F.col("row_count").desc(), F.col("value").asc()],
        F.lit(1),
        out_col="__rank",
    )
    return ranked.select(
        group_col,
        "value",
        (F.col("__rank") - 1).cast("double").alias("index"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )


class _DictionaryParams(HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    pass


class DictionaryIndexer(Estimator, _DictionaryParams):
    """Learn the dictionary of some text columns without nulls.

    It is written to the session's shared working folder and must stay there as long as
    the fitted model is used.
    """

    @keyword_only
    def __init__(self, inputCols: Sequence[str] | None = None, outputCols: Sequence[str] | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "DictionaryIndexerModel":
        spark = dataset.sparkSession
        columns = [F.struct(F.lit(i).alias("column"), qcol(c).alias("value")) for i, c in enumerate(self.getInputCols())]
        path = work_path(spark, "dictionary")
        ranked_values(dataset.select(F.inline(F.array(*columns))), "column").write.parquet(path)
        # One row for each column.
        sizes = dict(spark.read.parquet(path).groupBy("column").count().collect())
        return DictionaryIndexerModel()._set(
            inputCols=self.getInputCols(), outputCols=self.getOutputCols(), dictionary=path,
            sizes=[float(sizes.get(i, 0)) for i in range(len(columns))],
        )


class DictionaryIndexerModel(Model, _DictionaryParams):
    """Look up the index of every value; a value that isn't in the dictionary gets the next one."""

    dictionary = Param(Params._dummy(), "dictionary", "folder of the written dictionary", TypeConverters.toString)
    sizes = Param(Params._dummy(), "sizes", "number of values of each column", TypeConverters.toListFloat)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        table = dataset.sparkSession.read.parquet(self.getOrDefault(self.dictionary))
        is_common = (F.col("index") < COMMON_VALUES) & (F.length("value") <= COMMON_CHARS)
        for i, (source, out, size) in enumerate(
            zip(self.getInputCols(), self.getOutputCols(), self.getOrDefault(self.sizes), strict=True)
        ):
            own = table.where(F.col("column") == i)
            common = own.where(is_common).select(F.col("value").alias("__common"), F.col("index").alias("__near"))
            rare = own.where(~is_common).select(
                F.col("value").alias("__rare"), F.col("index").alias("__far"), F.lit(0).alias("__no_spread")
            )
            # At most COMMON_VALUES short texts.
            dataset = dataset.join(F.broadcast(common), qcol(source) == F.col("__common"), "left").withColumn(
                "__spread", F.when(F.col("__near").isNull(), 0).otherwise(1 + F.floor(F.rand(i) * SPREAD).cast("int"))
            )
            dataset = (
                dataset.join(rare, (qcol(source) == F.col("__rare")) & (F.col("__spread") == F.col("__no_spread")), "left")
                .withColumn(out, F.coalesce("__near", "__far", F.lit(size)))
                .drop("__common", "__near", "__spread", "__rare", "__far", "__no_spread")
            )
        return dataset
