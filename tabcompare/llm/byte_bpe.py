"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary is a file of ranks, one base64 token and its id per line. It is
loaded into the tokenizers library, whose byte-level models work on characters:
every byte stands for one printable character. Decoding reverses that table.

Texts repeat their words, so each worker encodes a distinct piece of text once
and keeps its ids for a while; a batch of texts costs one lookup per piece.

Defined results: a null or empty text has no tokens; repeated rows have equal ones;
an empty table stays empty. Ids decode to exactly the
bytes of the text. A character may be split over several tokens: in offsets
each of them covers that character, and decoding a cut list of ids to text puts
a replacement character in place of the incomplete one.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tabcompare.llm.pieces import PATTERN as PIECES
from tabcompare.llm.pieces import PieceMemory, byte_characters, gather
from tabcompare.llm.textbytes import limit_batches


def _ragged(values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(values), np.uint8), np.cumsum([0, *map(len, values)])


def _ranks(rank_lines: bytes) -> dict[bytes, int]:
    pairs = map(bytes.split, rank_lines.splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def byte_level_model(rank_lines: bytes) -> str:
    """The vocabulary in the tokenizers library's own format.

    Finding the merges takes much memory for a moment, so workers get the finished model.
    """
    ranks, characters = _ranks(rank_lines), byte_characters()
    name = lambda token: "".join(characters[b] for b in token)
    # Two neighbours merge whenever they make a token, lowest rank first.
    merges = [
        (name(token[:cut]), name(token[cut:]))
        for token in sorted(ranks, key=ranks.get)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    return Tokenizer(BPE({name(token): rank for token, rank in ranks.items()}, merges, ignore_merges=True)).to_str()


class ByteBpe:
    """One loaded vocabulary."""

    def __init__(self, rank_lines: bytes, model: str | None = None):
        self._memory = PieceMemory(Tokenizer.from_str(model or byte_level_model(rank_lines)).model)
        ranks = _ranks(rank_lines)
        self.token_bytes: list[bytes] = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self._bytes = _ragged(self.token_bytes)
        self._decimals = _ragged([b"%d," % i for i in range(len(self.token_bytes))])

    def encode_texts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and offsets of every slice of a column of texts."""
        return self._memory.encode_texts(texts)

    def encode(self, text: str) -> list[int]:
        return next(self.encode_texts(pa.array([text], pa.string())))[0].tolist()

    def decode_bytes(self, ids) -> bytes:
        return gather(*self._bytes, np.asarray(ids, np.int64))[0].tobytes()

    def decode(self, ids) -> str:
        return self.decode_bytes(ids).decode("utf-8", errors="replace")

    def decimals(self, ids) -> bytes:
        """The ids as decimal numbers with commas between them."""
        return gather(*self._decimals, np.asarray(ids, np.int64))[0].tobytes()[:-1]

    def offsets(self, ids) -> list[tuple[int, int]]:
        """First and end character that each token covers, in part or whole."""
        data = np.frombuffer(self.decode_bytes(ids), np.uint8)
        ends = np.cumsum([len(self.token_bytes[i]) for i in ids], dtype=np.int64)
        starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        return [(int(character[a]), int(character[b - 1]) + 1) for a, b in zip(starts, ends, strict=True)]


@lru_cache(maxsize=2)
def _loaded(rank_lines: bytes, model: str) -> ByteBpe:
    return ByteBpe(rank_lines, model)


def _broadcast(spark: SparkSession, vocabulary: str) -> Broadcast:
    """The vocabulary for all workers: its size doesn't depend on the data."""
    limit_batches(spark)
    rank_lines = vocabulary_bytes(spark, vocabulary)
    return spark.sparkContext.broadcast((rank_lines, byte_level_model(rank_lines)))


def vocabulary_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file, from the driver's disk or any store that Spark reads."""
    if os.path.exists(path):
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])


def encode_texts(documents: DataFrame, vocabulary: str, text_col: str = "text", with_offsets: bool = False) -> DataFrame:
    """Add ``token_ids``, and with offsets ``token_spans``, to every row.

    ``vocabulary`` is the path of a rank file.
    """
    shared = _broadcast(documents.sparkSession, vocabulary)
    kind = "struct<ids:array<int>" + (",spans:array<struct<start:int,end:int>>" if with_offsets else "") + ">"

    @F.arrow_udf(kind)
    def encode(texts: pa.Array) -> pa.Array:
        bpe = _loaded(*shared.value)
        ids = [own[a:b] for own, bounds in bpe.encode_texts(texts) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        columns = {"ids": pa.array(ids, pa.list_(pa.int32()))}
        if with_offsets:
            spans = [[{"start": a, "end": b} for a, b in bpe.offsets(x)] for x in ids]
            columns["spans"] = pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
        return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))

    out = documents.withColumn("__tokens", encode(F.col(text_col)))
    added = {"token_ids": F.col("__tokens.ids")} | ({"token_spans": F.col("__tokens.spans")} if with_offsets else {})
    return out.withColumns(added).drop("__tokens")


def decode_tokens(encoded: DataFrame, vocabulary: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that every row's ids stand for."""
    shared = _broadcast(encoded.sparkSession, vocabulary)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        bpe = _loaded(*shared.value)
        return pa.array([bpe.decode_bytes(x.values if x.is_valid else ()) for x in ids], pa.binary())

    return encoded.withColumn("decoded", decode(F.col(ids_col)))


def token_digests(documents: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` and the digests ``ids_sha256`` and ``decoded_sha256``.

    For comparing tokenizations: each text is encoded and its ids decoded where
    it lies, without sending the ids themselves to the engine and back.
    """
    shared = _broadcast(documents.sparkSession, vocabulary)

    @F.arrow_udf("struct<n:bigint,ids:string,decoded:string>")
    def digest(texts: pa.Array) -> pa.Array:
        bpe = _loaded(*shared.value)
        counts, id_digests, byte_digests = [], [], []
        for ids, bounds in bpe.encode_texts(texts):
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                counts.append(b - a)
                id_digests.append(sha256(bpe.decimals(ids[a:b])).hexdigest())
                byte_digests.append(sha256(bpe.decode_bytes(ids[a:b])).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()), pa.array(byte_digests, pa.string())],
            names=["n", "ids", "decoded"],
        )

    return (
        documents.withColumn("__digest", digest(F.col(text_col)))
        .withColumns(
            {"n_tokens": F.col("__digest.n"), "ids_sha256": F.col("__digest.ids"), "decoded_sha256": F.col("__digest.decoded")}
        )
        .drop("__digest")
    )
