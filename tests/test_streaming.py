import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcompare.operators import profile
from tabcompare.streaming.csv_ingest import start_csv_ingest
from tabcompare.streaming.null_profile import read_null_profile, start_null_profile


def _write_parts(df, folder, parts):
    """Write ``df`` as separate Parquet files, one per part, in arrival order."""
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        df.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_null_profile_stream_resumes_without_double_counting(spark, small_dir, scratch):
    table = spark.read.parquet(os.path.join(small_dir, "passengers.parquet"))
    tagged = table.withColumn("__part", (F.col("passenger_id") % 3).cast("int"))
    staged = _write_parts(tagged, os.path.join(scratch, "staged"), 3)
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def arrive(i):
        for f in os.listdir(staged[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(staged[i], f), os.path.join(source, f"{i}-{f}"))

    arrive(0)
    arrive(1)
    start_null_profile(spark, source, table.schema, out, ckpt).awaitTermination()
    arrive(2)  # arrives after a stop; the restarted job takes only this file
    start_null_profile(spark, source, table.schema, out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in read_null_profile(spark, out, table.columns).collect())
    expected = sorted(tuple(r) for r in profile.null_profile(table).collect())
    assert got == expected


def test_csv_ingest_is_exactly_once_and_quarantines(spark, scratch):
    # Made-up export lines: one short record line and one with an extra field.
    lines = [
        (1, 1, "a,b,c"), (1, 2, "1,x,2.5"), (1, 3, "2,y"), (1, 4, ""),
        (2, 1, "a,b,c"), (2, 2, '3,"q, r",4'), (2, 3, "4,z,5,extra"),
    ]
    schema = "file_id bigint, line_no int, line string"
    source = os.path.join(scratch, "lines")
    df = spark.createDataFrame(lines, schema)
    df.where("file_id = 1").coalesce(1).write.parquet(os.path.join(scratch, "s1"))
    df.where("file_id = 2").coalesce(1).write.parquet(os.path.join(scratch, "s2"))
    os.makedirs(source)
    record = T.StructType(
        [T.StructField("a", T.LongType()), T.StructField("b", T.StringType()), T.StructField("c", T.DoubleType())]
    )
    line_schema = df.schema

    def arrive(name):
        folder = os.path.join(scratch, name)
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f), os.path.join(source, f"{name}-{f}"))

    def run():
        for q in start_csv_ingest(spark, source, line_schema, record, os.path.join(scratch, "rows"),
                                  os.path.join(scratch, "bad"), os.path.join(scratch, "ckpt")):
            q.awaitTermination()

    arrive("s1")
    run()
    run()  # nothing new: no repeats
    arrive("s2")
    run()
    rows = sorted((r.file_id, r.line_no, r.a, r.b, r.c) for r in spark.read.parquet(os.path.join(scratch, "rows")).collect())
    assert rows == [(1, 2, 1, "x", 2.5), (2, 2, 3, "q, r", 4.0)]
    bad = sorted((r.file_id, r.line_no, r.n_fields) for r in spark.read.parquet(os.path.join(scratch, "bad")).collect())
    assert bad == [(1, 3, 2), (2, 3, 4)]
