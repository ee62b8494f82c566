"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paidlens.llm.columns import with_text_columns

# How words, numbers, other signs and blanks are told apart before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PART_CHARS = 20_000
LONGEST_PART = 500_000

# Every match of the split pattern ends where a character that is not white
# space meets white space, so a text may be cut there.
_SAFE_CUT = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")


def share_file(spark: SparkSession, path: str) -> Callable[[], str]:
    """Send a file to every executor; the result gives its place there."""
    spark.sparkContext.addFile(path)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return lambda: SparkFiles.get(name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 token, blank, rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def load_encoding(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """A tiktoken encoding without special tokens."""
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=read_ranks(path), special_tokens={})


def safe_parts(text: str) -> Iterator[str]:
    """Cut a long text where no match of the split pattern can reach across."""
    start = 0
    while len(text) - start > PART_CHARS:
        cut = _SAFE_CUT.search(text, start + PART_CHARS)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text of any length, the same as encoding it in one piece.

    A part that stays very long, such as millions of blanks in a row, would
    exhaust the library's own splitter; its matches are found here instead.
    """
    ids: list[int] = []
    for part in safe_parts(text):
        if len(part) <= LONGEST_PART:
            ids += encoding.encode_ordinary(part)
        else:
            for piece in regex.finditer(encoding._pat_str, part):
                ids += encoding._encode_single_piece(piece.group())
    return ids


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids``: the token ids as little-endian unsigned 32-bit integers.

    A null text encodes as an empty one. Rows that repeat are encoded alike.
    An existing column ``ids`` is replaced.
    """
    place = share_file(docs.sparkSession, ranks_path)

    def compute():
        encoding = load_encoding(place())
        return lambda texts: [[np.array(encode(encoding, t or ""), "<u4").tobytes() for t in texts]]

    return with_text_columns(docs, text_col, T.StructType([T.StructField("ids", T.BinaryType())]), compute)


def decode_ids(encoded: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``: the raw bytes that the token ids stand for (null ids: none)."""
    place = share_file(encoded.sparkSession, ranks_path)

    def compute():
        encoding = load_encoding(place())
        return lambda rows: [[encoding.decode_bytes(np.frombuffer(r or b"", "<u4").tolist()) for r in rows]]

    return with_text_columns(encoded, ids_col, T.StructType([T.StructField("decoded", T.BinaryType())]), compute)
