"""Byte-level BPE encoding and decoding with a local rank file.

The vocabulary is a ``.tiktoken`` file: one base64 token and its rank per line.
Texts longer than ``PIECE_CHARS`` are encoded in pieces.  A piece ends only before
white space that follows a visible character.  No match of the split pattern
crosses such a place, so the ids equal those of the text encoded at once.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 100_000
_BOUNDARY = re.compile(r"(?<=\S)(?=\s)")
_BLANKS = re.compile(r"\s{1000,}")


class ByteBPE:
    """Encoder and decoder for one rank file's content."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self._encoding = tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Token ids of the whole text, without special tokens."""
        ids: list[int] = []
        for piece in pieces(text):
            ids += self._encode_piece(piece)
        return ids

    def _encode_piece(self, text: str) -> list[int]:
        ids, start = [], 0
        for run in _BLANKS.finditer(text):  # a long white run costs the pattern a step back for each character
            ids += self._encoding.encode_ordinary(text[start:run.start()])
            # The last blank belongs to what follows; all before it is one match.
            start = run.end() if run.end() == len(text) else run.end() - 1
            ids += self._encoding._encode_single_piece(text[run.start():start])
        return ids + self._encoding.encode_ordinary(text[start:])

    def decode(self, ids: list[int]) -> bytes:
        """The exact bytes that the ids stand for; they need not be valid UTF-8."""
        return self._encoding.decode_bytes(ids)


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text where every tokenisation has a boundary."""
    start = 0
    while len(text) - start > size:
        cut = _BOUNDARY.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=4)
def _shipped(name: str) -> ByteBPE:
    with open(SparkFiles.get(name), "rb") as file:
        return ByteBPE(file.read())


def ship(spark: SparkSession, rank_path: str) -> str:
    """Send the rank file to every executor; returns the name that tasks open it by."""
    spark.sparkContext.addFile(rank_path)
    return rank_path.rstrip("/").rpartition("/")[2]


def encode_column(spark: SparkSession, rank_path: str, text: Column) -> Column:
    """Ids of each text as array<int>; null counts as the empty text."""
    name = ship(spark, rank_path)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        bpe = _shipped(name)
        return texts.map(lambda t: np.array(bpe.encode(t or ""), np.int32))  # a list takes ten times the memory

    return encode(text)


def decode_column(spark: SparkSession, rank_path: str, ids: Column) -> Column:
    """The bytes of each array of ids; null gives null."""
    name = ship(spark, rank_path)

    @F.pandas_udf("binary")
    def decode(rows: pd.Series) -> pd.Series:
        bpe = _shipped(name)
        return rows.map(lambda x: None if x is None else bpe.decode([int(i) for i in x]))

    return decode(ids)


def encode_digests(documents: DataFrame, rank_path: str) -> DataFrame:
    """Round trip of every text, as (doc_id, n_tokens, ids_sha256, decoded_sha256).

    The digests cover the decimal ids joined by one space and the decoded bytes.
    Null and empty texts have no tokens and the digest of nothing.
    """
    name = ship(documents.sparkSession, rank_path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        bpe = _shipped(name)
        rows = []
        for text in texts:
            ids = bpe.encode(text or "")
            rows.append((len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256(bpe.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", digests(F.col("text")).alias("d")).select("doc_id", "d.*")
