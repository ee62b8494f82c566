"""Packing of tokenised documents into fixed-length training sequences.

Best-fit decreasing: pieces are placed from the longest to the shortest,
each into the open sequence with the least room that still holds it. Lengths
are whole numbers up to the sequence length, so the packing is worked out
over the count of pieces of each length, a table that never grows beyond one
row per length, and gives exactly what placing every piece in turn would.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paidlens.llm.bpe import SPLIT_PATTERN, encode, share_file
from paidlens.llm.columns import with_text_columns
from paidlens.operators.joins import broadcast_if_small
from paidlens.sources.storage import stored

SEQUENCE_TOKENS = 1024
END_ID = 2


class RoomTree:
    """Segment tree over remaining room: which amounts have an open sequence."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)

    def add(self, room: int, sequences: int) -> None:
        """Change the number of open sequences with this much room."""
        node = room + self.leaves
        while node:
            self.open[node] += sequences
            node >>= 1

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open sequence has."""
        node = length + self.leaves
        if self.open[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.open[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.open[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go.

    Each row (length, first, last, each, sequence, offset) places the pieces
    numbered first to last of that length: ``each`` in a row into every
    sequence from ``sequence`` on, beginning at ``offset``.
    """
    tree, ranges, plan, opened = RoomTree(capacity), {}, [], 0

    def keep(room: int, first: int, number: int) -> None:
        if number and room:
            ranges.setdefault(room, []).append((first, number))
            tree.add(room, number)

    for length in sorted(counts, reverse=True):
        placed, total = 0, counts[length]
        while placed < total:
            left = total - placed
            room = tree.tightest(length)
            if room is None:
                room = capacity
                first, number = opened, -(-left // (capacity // length))
                opened += number
            else:
                first, number = ranges[room].pop()
                tree.add(room, -number)
            each = room // length
            full = min(number, left // each)
            if full:
                plan.append((length, placed, placed + full * each - 1, each, first, capacity - room))
                keep(room - each * length, first, full)
                placed, first, number = placed + full * each, first + full, number - full
            rest = total - placed
            if number and 0 < rest < each:
                plan.append((length, placed, total - 1, rest, first, capacity - room))
                keep(room - rest * length, first, 1)
                placed, first, number = total, first + 1, number - 1
            keep(room, first, number)
    return plan


def numbered_by_length(rows: DataFrame, capacity: int) -> DataFrame:
    """``rows`` with their partition, ``part``, and their number among its rows of the same ``len``.

    Rows, which can hold all token ids, are numbered where they lie and never sent to other tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.column("len").to_numpy()
            order = np.argsort(lengths, kind="stable")
            ranked = lengths[order]
            nth = np.empty(len(lengths), np.int64)
            nth[order] = np.arange(len(lengths)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(lengths, minlength=capacity + 1)
            added = [pa.array(np.full(len(lengths), part, np.int32)), pa.array(nth)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "part", "nth"])

    added = [T.StructField("part", T.IntegerType()), T.StructField("nth", T.LongType())]
    return rows.mapInArrow(run, T.StructType([*rows.schema, *added]))


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length_col: str = "length") -> DataFrame:
    """``pieces`` with the sequence_id and offset where best-fit decreasing places each.

    Lengths must lie between 1 and ``capacity``; any other, a null one
    included, stops the job, since such a piece has no place. Repeated rows
    are separate pieces; an empty table gives an empty result. Existing
    columns named sequence_id or offset are replaced.
    """
    spark = pieces.sparkSession
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    given = F.col(f"`{length_col}`")
    wrong = F.concat(F.lit("a piece cannot be placed, its length is "), F.coalesce(given.cast("string"), F.lit("null")))
    length = F.when(given.between(1, capacity), given.cast("int")).otherwise(F.raise_error(wrong).cast("int"))
    row = F.struct(*[F.col(f"`{c}`") for c in names])
    rows = pieces.select(row.alias("row"), length.alias("len"))
    rows = stored(numbered_by_length(rows, capacity), "pieces", compression="zstd")
    counts = stored(rows.groupBy("len", "part").count(), "piece_counts")
    before = F.sum("count").over(Window.partitionBy("len").orderBy("part")) - F.col("count")
    starts = counts.select("len", "part", before.alias("before"))  # one row per length and partition
    numbered = rows.join(broadcast_if_small(starts), ["len", "part"])
    numbered = numbered.select("row", "len", (F.col("nth") + F.col("before")).alias("number"))
    totals = {r["len"]: r["n"] for r in counts.groupBy("len").agg(F.sum("count").alias("n")).collect()}
    plan = spark.createDataFrame(
        best_fit_plan(totals, capacity),
        "plan_len int, first long, last long, each long, sequence long, at long",
    )
    within = F.col("number") - F.col("first")
    return numbered.join(
        F.broadcast(plan),
        (F.col("len") == F.col("plan_len")) & F.col("number").between(F.col("first"), F.col("last")),
    ).select(
        "row.*",
        (F.col("sequence") + F.floor(within / F.col("each"))).alias("sequence_id"),
        (F.col("at") + within % F.col("each") * F.col("len")).alias("offset"),
    )


def byte_symbols() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=1)
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizers file, whose ids follow its merge order, run by tiktoken.

    It gives the ids of the tokenizers library several times as fast.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    symbols = byte_symbols()
    ranks = {
        bytes(symbols[c] for c in token): number
        for token, number in spec["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode_with_specials(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text of any length, in which special strings stand for their own ids."""
    specials = sorted(encoding.special_tokens_set, key=len, reverse=True)
    ids: list[int] = []
    for part in re.split(f"({'|'.join(map(re.escape, specials))})", text) if specials else [text]:
        ids += [encoding.encode_single_token(part)] if part in encoding.special_tokens_set else encode(encoding, part)
    return ids


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece of each document: piece, start, length, ids_crc32 and ids.

    A document's ids end with ``end_id``. Only documents longer than
    ``capacity`` are cut; the first piece takes the remainder. A null text is
    an empty one. ids are little-endian unsigned 32-bit integers. Existing
    columns with these names are replaced.
    """
    place = share_file(docs.sparkSession, tokenizer_path)
    parts = [
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ]
    parts += [T.StructField("ids", T.BinaryType())] if with_ids else []

    def cut(ids: np.ndarray) -> list[tuple]:
        ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        rows = []
        for number, end in enumerate(ends):
            start = max(0, end - capacity) if number else 0
            raw = ids[start:end].tobytes()
            rows.append((number, start, end - start, zlib.crc32(raw), raw)[: len(parts)])
        return rows

    def compute():
        encoding = byte_level_encoding(place())
        names = [p.name for p in parts]

        def pieces(text: str) -> list[dict]:
            ids = np.array([*encode_with_specials(encoding, text), end_id], "<u4")
            return [dict(zip(names, row)) for row in cut(ids)]

        return lambda texts: [[pieces(t or "") for t in texts]]

    field = T.StructType([T.StructField("_pieces", T.ArrayType(T.StructType(parts)))])
    made = with_text_columns(docs, text_col, field, compute, keep_text=False)
    kept = [c for c in made.columns if c not in {"_pieces", *(p.name for p in parts)}]
    return made.select(*[F.col(f"`{c}`") for c in kept], F.inline("_pieces"))
