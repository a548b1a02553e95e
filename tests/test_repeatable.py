"""Results that must not depend on row layout, storage layout or missing values."""

from pyspark.sql import functions as F

from tabcompare.operators import clean, profile
from tabcompare.operators.compare import build_training_set
from tabcompare.plans import streams


def _table(spark, n=600):
    # Made-up rows with one strongly skewed column.
    return spark.range(n).select(
        "id", (F.col("id") % 7).alias("a"), F.exp(F.col("id") % 11).alias("skewed"), (F.col("id") % 2).alias("y")
    )


def test_random_split_is_drawn_once(spark):
    shuffled = _table(spark).repartition(7, F.rand())
    training = build_training_set(shuffled, "y", ["a", "skewed"])
    assert training.n_train == training.train.count()
    assert training.train.count() + training.test.count() == 600
    training.close()


def test_outliers_are_treated_with_a_target_and_a_new_grid_is_fitted(spark):
    training = build_training_set(_table(spark), "y", ["a", "skewed"], key="id", treat_outliers=True)
    low, high = (training.fit("NaiveBayes", grid={"smoothing": [s]}, folds=2).best_params for s in (0.2, 0.5))
    assert low != high
    training.close()


def test_latest_record_survives_without_order_values(spark):
    rows = spark.createDataFrame([(1, None, "x"), (2, 5, "old"), (2, 9, "new"), (2, None, "none")], "k int, at int, v string")
    assert {(r.k, r.v) for r in clean.latest_records(rows, "k", "at").collect()} == {(1, "x"), (2, "new")}


def test_every_column_has_a_distinct_count(spark):
    rows = spark.createDataFrame([(1, None), (2, None)], "a int, b string")
    for table, expected in ((rows, {"a": 2, "b": 0}), (rows.limit(0), {"a": 0, "b": 0})):
        assert {r[0]: r[1] for r in profile.distinct_counts_approx(table).collect()} == expected


def test_streams_read_a_table_of_part_files(spark, small_dir, scratch):
    spark.read.parquet(f"{small_dir}/passengers.parquet").repartition(3).write.parquet(f"{scratch}/passengers.parquet")
    got = streams.streaming_null_profile(spark, scratch).collect()
    want = streams.streaming_null_profile(spark, small_dir).collect()
    assert sorted(got) == sorted(want) and got
