import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabcompare.functions.ordering import ordered_running_total
from tabcompare.operators import clean, profile


def _brute_quantile(values, p):
    s = sorted(values)
    return s[max(1, math.ceil(round(p * len(s), 9))) - 1]


def test_exact_quantiles_match_brute_force_with_hot_value(spark):
    rng = random.Random(7)
    a = [0.0] * 400 + [rng.uniform(-50, 50) for _ in range(800)]  # a third is one value
    b = [float(rng.randint(0, 5)) for _ in range(1200)]
    df = spark.createDataFrame(list(zip(a, b)), "a double, b double").repartition(5)
    got = {r.column_name: (r.lower, r.upper) for r in profile.exact_quantiles(df, ["a", "b"]).collect()}
    for name, values in (("a", a), ("b", b)):
        assert got[name] == (_brute_quantile(values, 0.01), _brute_quantile(values, 0.99))


def test_approximate_quantiles_within_rank_error(spark):
    rng = random.Random(3)
    values = [rng.gauss(0, 1) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    r = profile.quantile_bounds(df, ["x"], rel_error=0.001).first()
    s = sorted(values)
    for v, p in ((r.lower, 0.01), (r.upper, 0.99)):
        rank = s.index(v) + 1
        assert abs(rank - math.ceil(p * len(s))) <= 0.001 * len(s) + 1


def test_ordered_running_total_matches_cumsum(spark):
    rng = random.Random(11)
    rows = [(g, float(i), rng.randint(1, 9)) for g in ("x", "y") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v double, w int")
    out = ordered_running_total(df, ["g"], [F.col("v")], F.col("w"), num_partitions=7).collect()
    for g in ("x", "y"):
        weights = [w for gg, _, w in sorted(rows) if gg == g]
        expect = np.cumsum(weights).tolist()
        got = [r.running_total for r in sorted((r for r in out if r.g == g), key=lambda r: r.v)]
        assert got == expect


def test_table_profile_and_distinct_counts(spark):
    df = spark.createDataFrame(
        [(1, "a", float("nan"), True), (2, "a ", 1.0, None), (2, None, None, False)],
        "k int, s string, x double, b boolean",
    )
    rows = {r.column_name: r for r in profile.table_profile(df).collect()}
    assert rows["s"].distinct_count == 2 and rows["s"].null_count == 1 and rows["s"].role == "categorical"
    assert rows["x"].distinct_count == 2 and rows["x"].minimum == 1.0
    assert rows["b"].minimum == 0.0 and rows["k"].skewness is not None
    approx = {r.column_name: r.approx_distinct for r in profile.distinct_counts_approx(df).collect()}
    assert approx == {"k": 2, "s": 2, "x": 2, "b": 2}
    empty = profile.table_profile(df.limit(0)).collect()
    assert [tuple(r)[3:] for r in empty] == [(0, 0, None, None)] * 4 and [r.column_name for r in empty] == df.columns
    high = profile.high_cardinality_columns(df, limit=1).collect()
    assert [(r.column_name, r.distinct_count) for r in high] == [("s", 2)]


def test_skewness_of_numbers_far_from_zero(spark):
    rng = random.Random(12)
    values = [700_000_000_000 + int(1000 * rng.random() ** 1.05) for _ in range(20_000)]
    df = spark.createDataFrame([(v, 0.1) for v in values], "id long, same double").repartition(7)
    got = {r.column_name: r.skewness for r in profile.skewness_profile(df, ["id", "same"]).collect()}
    mean = Fraction(sum(values), len(values))
    second, third = (sum((v - mean) ** k for v in values) / len(values) for k in (2, 3))
    assert got["id"] == pytest.approx(float(third) / float(second) ** 1.5, rel=1e-10)
    assert got["same"] is None


def test_exact_quantiles_rank_only_bracketed_values(spark):
    df = spark.range(300_000).select(
        ((F.col("id") * 7919) % 300_007).cast("double").alias("spread"),
        F.when(F.col("id") % 3 == 0, 0.0).otherwise(F.col("id").cast("double")).alias("hot"),
        F.lit(None).cast("double").alias("nothing"),
    )
    rows = df.select("spread", "hot").toPandas()
    got = {r.column_name: (r.lower, r.upper) for r in profile.exact_quantiles(df, df.columns).collect()}
    for c in rows:
        ordered = sorted(rows[c])
        assert got[c] == (ordered[2999], ordered[296_999])
    assert got["nothing"] == (None, None)
    empty = df.limit(0)
    assert clean.winsorize(empty, profile.exact_quantiles(empty, ["spread", "hot"]), keep=["nothing"]).columns == ["nothing", "spread", "hot"]
