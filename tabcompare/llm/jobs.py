"""Ready-made jobs over a folder of corpus tables, each ``job(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcompare.llm.byte_bpe import token_digests
from tabcompare.llm.language import identify_language
from tabcompare.llm.line_quality import clean_lines
from tabcompare.llm.mixing import mix_sources
from tabcompare.llm.near_duplicates import mark_near_duplicates
from tabcompare.llm.packing import pack, token_pieces
from tabcompare.llm.paragraph_dedup import repeated_paragraphs
from tabcompare.llm.personal_data import find_personal_data
from tabcompare.llm.suffix_dedup import remove_repeated_bytes
from tabcompare.llm.toxicity import score_toxicity
from tabcompare.llm.vector_search import top_products
from tabcompare.sources import read_table


def held_out(key: str = "doc_id") -> Column:
    """A fixed fifth of the ids, kept from all fitting."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def multilingual_vocabulary() -> str:
    """Path of the many-language rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which one of each group stays."""
    return mark_near_duplicates(read_table(spark, sf_dir, "documents"))


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, read_table(spark, sf_dir, "labels"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements and verdict of the quality rules for every document."""
    return clean_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the bytes they decode to, for every document."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return token_digests(documents, multilingual_vocabulary()).drop("text")


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of them."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    return identify_language(documents, ~held_out()).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return find_personal_data(read_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    return top_products(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier documents."""
    return remove_repeated_bytes(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def paragraphs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Paragraphs and passages of every document that repeat one of an earlier place in the corpus."""
    found = repeated_paragraphs(read_table(spark, sf_dir, "documents"))
    return found.select(
        "doc_id", "n_paragraphs", F.size("removed").alias("n_removed"), F.array_distinct("removed.line").alias("removed_lines"),
        F.array_sort(F.array_distinct("removed.first_in")).alias("first_in"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of 5:2:1 and one and a half epochs takes from every document."""
    return mix_sources(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(read_table(spark, sf_dir, "documents"), tokenizer)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
