"""From raw documents to token ids: clean, deduplicate, mask, mix and encode.

Each stage takes all that its predecessor kept. ``run`` writes every stage as
Parquet on shared storage and reads it again, so a lost executor never costs
more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcompare.llm.byte_bpe import decode_tokens, encode_texts
from tabcompare.llm.jobs import multilingual_vocabulary
from tabcompare.llm.line_quality import keep_clean
from tabcompare.llm.mixing import mix_sources
from tabcompare.llm.near_duplicates import mark_near_duplicates
from tabcompare.llm.personal_data import mask_personal_data
from tabcompare.workspace import work_path


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought in line with the text, where the table has it."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and failing lines of the others."""
    return _with_length(keep_clean(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, once, and all documents without an id."""
    kept = mark_near_duplicates(docs).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    # The smallest row of a repeated id, so that every run keeps the same one.
    once = docs.join(kept, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return once.select("row.*").unionByName(docs.where("doc_id IS NULL"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and credentials."""
    return _with_length(mask_personal_data(docs)).select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    copies = mix_sources(docs.select("doc_id", "text", "source")).where("copies > 0").select("doc_id", "copies").dropDuplicates(["doc_id"])
    # The row in one column: none of its names can clash.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    mixed = rows.join(copies, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with a check that they decode to it."""
    vocabulary = multilingual_vocabulary()
    encoded = decode_tokens(encode_texts(docs, vocabulary), vocabulary)
    exact = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "utf-8")
    return encoded.select("doc_id", "source", "token_ids", F.size("token_ids").alias("n_tokens"), exact.alias("round_trip"))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
