from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcompare.operators import features
from tabcompare.operators.split import hash_split


def test_slot_order_sorts_by_code_point():
    schema = T.StructType(
        [T.StructField(n, t) for n, t in [("b", T.DoubleType()), ("a_", T.IntegerType()),
                                           ("a", T.StringType()), ("aB", T.StringType()),
                                           ("flag", T.BooleanType())]]
    )
    slots = features.feature_slots(schema, ["b", "a_", "a", "aB", "flag"])
    assert [s.feature for s in slots] == ["a_", "b", "flag", "aB_num", "a_num"]


def test_indexes_by_falling_count_then_text(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "c", "10", "2"]], "v string")
    vocab = features.category_vocabulary(df, ["v"]).orderBy("category_index").collect()
    assert [r.value for r in vocab] == ["c", "10", "2", "a", "b"]
    prepared = features.prepare_features(df, None, ["v"], scale=False)
    got = {r[0] for r in prepared.data.select(vector_to_array("features")[0]).collect()}
    assert got == {0.0, 1.0, 2.0, 3.0, 4.0}


def test_train_fitted_preparation_handles_unseen_and_out_of_range(spark):
    # Made-up rows: one category and one extreme value appear only in test rows.
    rows = [(i, "x" if i % 2 else "y", float(i % 10), "a") for i in range(200)]
    rows += [(1000, "only-in-test", -50.0, "b")]
    df = spark.createDataFrame(rows, "id long, cat string, num double, target string")
    df = df.withColumn("split", F.when(F.col("id") == 1000, "test").otherwise("train"))
    prepared = features.prepare_features(df, "target", ["cat", "num"], split_col="split", keep=["id"])
    row = prepared.data.where("id = 1000").select(vector_to_array("features").alias("f")).first()
    assert row.f[0] == 0.0  # below the training minimum: clamped, not negative
    assert row.f[1] == 1.0  # unseen category: index 2 of [0, 2], scaled to 1
    values = prepared.data.select(F.explode(vector_to_array("features")).alias("v"))
    assert values.where("v < 0 or v > 1").count() == 0


def test_constant_slot_scales_to_half_and_odd_names(spark):
    df = spark.createDataFrame(
        [(1.0, 5.0, "p", 0), (2.0, 5.0, "q", 1), (3.0, 5.0, "p", 1)],
        "`x.y` double, features double, label string, target int",
    )
    prepared = features.prepare_features(df, "target", ["x.y", "features", "label"])
    rows = sorted(tuple(r.f) for r in prepared.data.select(vector_to_array("features").alias("f")).collect())
    assert all(r[0] == 0.5 for r in rows)  # constant slot "features"
    assert [r[1] for r in rows] == [0.0, 0.5, 1.0]
    assert [s.feature for s in prepared.slots] == ["features", "x.y", "label_num"]
    labels = sorted(r.label for r in prepared.data.select("label").collect())
    assert labels == [0.0, 0.0, 1.0]


def test_hash_split_is_by_key_text(spark):
    df = spark.createDataFrame([(700000000000,), (700000000000,)], "k long")
    rows = hash_split(df, "k").collect()
    assert {(r.bucket, r.split) for r in rows} == {(45, "train")}


def test_text_features_of_any_size_get_the_same_indexes(spark):
    # Made-up column: one value in half of the rows, and 100,000 rare ones.
    df = spark.range(200_000).select(
        "id", F.when(F.col("id") % 2 == 0, "often").otherwise(F.concat(F.lit("v"), F.col("id"))).alias("v")
    ).unionByName(spark.createDataFrame([(-1, None), (-2, "v7"), (-3, "x" * 2000)], "id long, v string"))
    held, looked_up = (
        features.prepare_features(df, None, ["v"], scale=False, keep=["id"], max_categories=limit)
        for limit in (1_000_000, 10_000)
    )
    a, b = ({r.id: r.f[0] for r in p.data.select("id", vector_to_array("features").alias("f")).collect()} for p in (held, looked_up))
    assert a == b and len(a) == 200_003 and a[0] == 0.0 and a[7] == a[-2] == 1.0
    unseen = spark.createDataFrame([("new",), ("often",)], "v string")
    values = [r.f[0] for r in features.apply_preparation(looked_up, unseen).select(vector_to_array("features").alias("f")).collect()]
    assert sorted(values) == [0.0, len(set(a.values()))]
