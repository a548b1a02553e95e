import math

import pytest

from tabcompare.operators import clean


def test_truncating_cast(spark):
    df = spark.createDataFrame([(7.9,), (-7.9,), (float("nan"),), (3e10,), (None,)], "x double")
    got = [r.x for r in clean.coerce_types(df, fractional="int").collect()]
    assert got == [7, -7, None, None, None]


def test_cast_and_fill_by_type(spark):
    df = spark.createDataFrame(
        [(None, float("nan"), None, None), (3, 2.5, True, "a")], "i int, d double, b boolean, s string"
    )
    coerced = clean.coerce_types(df)
    assert [f.dataType.simpleString() for f in coerced.schema.fields] == ["int", "double", "int", "string"]
    filled = clean.fill_nulls(coerced).collect()
    assert tuple(filled[0]) == (0, 0.0, 0, "0")
    assert tuple(filled[1]) == (3, 2.5, 1, "a")


def test_outlier_treatment_rules(spark):
    # right skew with lower bound above -1: log; left skew: exp; symmetric: untouched
    rows = [(float(i), float(i % 3), 5 - float(i) / 100) for i in range(1, 101)]
    rows += [(1000.0, 1.0, 5 - 1000.0 / 100)] * 3
    df = spark.createDataFrame(rows, "r double, flat double, l double")
    report = {r.column_name: r for r in clean.outlier_report(df, ["r", "flat", "l"]).collect()}
    assert report["r"].treatment == "log" and report["flat"].treatment == "none"
    assert report["l"].treatment == "exp"
    treated = clean.treat_outliers(df, ["r", "flat", "l"]).collect()
    lo, hi = report["r"].lower, report["r"].upper
    assert treated[-1].r == pytest.approx(math.log1p(min(max(1000.0, lo), hi)))
    assert treated[0].flat == 1.0


def test_log_domain_falls_back_to_clip(spark):
    rows = [(-5.0,)] * 5 + [(float(i),) for i in range(90)] + [(10000.0,)] * 5
    df = spark.createDataFrame(rows, "x double")
    report = clean.outlier_report(df, ["x"]).first()
    assert report.skewness > 1 and report.lower <= -1 and report.treatment == "clip"
    assert clean.treat_outliers(df, ["x"]).agg({"x": "min"}).first()[0] == report.lower
