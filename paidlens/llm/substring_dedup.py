"""Removal of passages that an earlier document, or an earlier place, has already.

Recurring passages are confirmed over the whole corpus first. Every window
of words has an anchor, the four-word run in it with the smallest hash, so
equal windows have equal anchors, and neighbouring windows share one. Runs of
windows with one anchor are compared as a whole; single windows are compared
only where an anchor recurs in different surroundings.

Confirmed passages are then compiled into Aho-Corasick automata, one for each
slice of documents that holds them, and the slice's documents are streamed
through it to locate every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paidlens.llm.columns import BLANKS, row_key, slices, under_plain_names, with_text_columns
from paidlens.sources.storage import stored

WINDOW_WORDS = 20
ANCHOR_WORDS = 4
SLICE_BYTES = 1 << 20

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that each bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


IS_BLANK = np.isin(np.arange(256), np.frombuffer(BLANKS.encode(), np.uint8))
BYTE_VALUES = _mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, to undo the place of a run."""
    powers, back = np.full(size, BASE, np.uint64), np.full(size, INVERSE, np.uint64)
    powers[0] = back[0] = 1
    return np.cumprod(powers), np.cumprod(back)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run values[start:end]; equal runs have equal hashes wherever they start."""
    powers, back = _powers(1 << len(values).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """The words of several texts in a row."""

    hashes: np.ndarray
    counts: np.ndarray  # words of each text
    starts: np.ndarray  # first byte of each word in its text


def read_words(texts: list[bytes | None]) -> Words:
    """Find and hash the words of UTF-8 texts; a null text has none."""
    raw = np.frombuffer(b"".join(part for text in texts for part in (text or b"", b"\n")), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(text or b"") + 1 for text in texts])])
    inside = np.concatenate([[False], ~IS_BLANK[raw]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    counts = np.diff(np.searchsorted(starts, offsets))
    hashes = run_hashes(BYTE_VALUES[raw], starts, ends) if len(starts) else np.zeros(0, np.uint64)
    return Words(hashes, counts, starts - np.repeat(offsets[:-1], counts))


def anchored_runs(words: np.ndarray, counts: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Runs of windows that share an anchor: text, first and last window start, anchor and run hashes."""
    near = window - ANCHOR_WORDS + 1
    bounds = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(max(0, len(words) - window + 1))
    starts = starts[starts + window <= bounds[1:][owner[: len(starts)]]]
    if not len(starts):
        empty = np.zeros(0, np.int64)
        return dict.fromkeys(("text", "start", "last", "anchor", "phrase"), empty) | {"again": empty.astype(bool)}
    places = np.arange(len(words) - ANCHOR_WORDS + 1)
    grams = run_hashes(words, places, places + ANCHOR_WORDS)
    at = starts + np.lib.stride_tricks.sliding_window_view(grams, near).argmin(axis=1)[starts]
    first = np.ones(len(starts), bool)
    first[1:] = (at[1:] != at[:-1]) | (owner[starts[1:]] != owner[starts[:-1]])
    begin = np.flatnonzero(first)
    low, high = starts[begin], starts[np.append(begin[1:], len(starts)) - 1]
    text, phrase = owner[low], run_hashes(words, low, high + window)
    return {
        "text": text,
        "start": low - bounds[text],
        "last": high - bounds[text],
        "anchor": grams[at[begin]].view(np.int64),
        "phrase": phrase.view(np.int64),
        "again": seen_before(text, phrase),
    }


def seen_before(text: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Whether the same text has the same value at an earlier row."""
    order = np.lexsort((np.arange(len(text)), value, text))
    again = np.zeros(len(text), bool)
    again[order[1:]] = (text[order[1:]] == text[order[:-1]]) & (value[order[1:]] == value[order[:-1]])
    return again


def _corpus_runs(docs: DataFrame, window: int) -> DataFrame:
    """Anchored runs of every document."""
    names = ["start", "last", "anchor", "phrase", "again"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text", SLICE_BYTES):
                words = read_words(part.column("_text").cast(pa.binary()).to_pylist())
                found = anchored_runs(words.hashes, words.counts, window)
                ids = part.column("_doc").take(pa.array(found["text"]))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(found[n]) for n in names)], names=["doc", *names]
                )

    schema = "doc decimal(38,0), start long, last long, anchor long, phrase long, again boolean"
    return docs.mapInArrow(run, schema)


def _contested_windows(docs: DataFrame, window: int) -> DataFrame:
    """Hashes of the single windows in the runs listed in ``_runs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for part in slices(batch, "_packed", SLICE_BYTES // 4):
                words = read_words([unpack.decompress(t) for t in part.column("_packed").to_pylist()])
                bounds = np.concatenate([[0], np.cumsum(words.counts)])
                spans = [
                    (row, bounds[row] + r["start"], bounds[row] + r["last"])
                    for row, runs in enumerate(part.column("_runs").to_pylist())
                    for r in sorted(runs, key=lambda r: r["start"])
                ]
                text, low, high = np.array(spans, np.int64).T
                sizes = high - low + 1
                text = np.repeat(text, sizes)
                starts = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low, sizes)
                content = run_hashes(words.hashes, starts, starts + window)
                columns = [
                    part.column("_doc").take(pa.array(text)),
                    pa.array(starts - bounds[text]),
                    pa.array(content.view(np.int64)),
                    pa.array(seen_before(text, content)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc", "start", "content", "again"])

    return docs.mapInArrow(run, "doc decimal(38,0), start long, content long, again boolean")


def confirm_passages(docs: DataFrame, packed: DataFrame, window: int) -> DataFrame:
    """(doc, start, last, first): runs of windows that also start in document ``first`` or earlier in ``doc``.

    Runs whose anchor occurs once are unique. Where an anchor always has the
    same run around it, or the run itself recurs, its later places are known
    as a whole. The first places of the differing runs around one anchor may
    still share single windows; only those are compared window by window.

    Each table of groups is stored before it is joined, so that Spark can
    split the rows of a very frequent key over several tasks.
    """
    runs = _corpus_runs(docs, window)
    later = (F.col("doc") > F.col("first")) | F.col("again")
    groups = runs.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("doc").alias("first"), F.min("phrase").alias("low"), F.max("phrase").alias("high")
    )
    groups = groups.where("n > 1").select("anchor", "first", (F.col("low") == F.col("high")).alias("alike"))
    groups = stored(groups, "anchors")
    met = runs.join(groups, "anchor").where(~F.col("alike") | later).drop("anchor")
    met = stored(met, "anchored_runs")
    varied = met.where("not alike").drop("first")
    recurring = stored(varied.groupBy("phrase").agg(F.min("doc").alias("first")), "phrases")
    varied = stored(varied.join(recurring, "phrase").drop("phrase", "alike"), "varied_runs")
    single = varied.where(~later).groupBy("doc").agg(F.collect_set(F.struct("start", "last")).alias("_runs"))
    windows = packed.select("_doc", "_packed").join(single.withColumnRenamed("doc", "_doc"), "_doc")
    windows = stored(_contested_windows(windows, window), "windows")
    seen = windows.groupBy("content").agg(F.count("*").alias("n"), F.min("doc").alias("first")).where("n > 1").drop("n")
    seen = stored(seen, "shared_windows")
    shared = windows.join(seen, "content").where(later)
    columns = ["doc", "start", "last", "first"]
    return (
        met.where("alike").select(columns)
        .union(varied.where(later).select(columns))
        .union(shared.withColumn("last", F.col("start")).select(columns))
    )


def spell(words: np.ndarray) -> str:
    """Word hashes as a string of three letters each, so that an automaton's nodes have few branches.

    Each of the three places has letters of its own; a match can only begin
    at the start of a word.
    """
    number = np.unique(words, return_inverse=True)[1]
    radix = int(len(words) ** (1 / 3)) + 2
    letters = np.stack([number // radix**2, number // radix % radix + radix, number % radix + 2 * radix], axis=1)
    return (letters + 1).astype("<u4").tobytes().decode("utf-32-le")


def joined_passages(found: list[dict], own: Decimal) -> Iterator[tuple[int, int, Decimal]]:
    """(start, last, first) with neighbouring runs that repeat the same other document made one."""
    held = None
    for start, last, first in sorted((p["start"], p["last"], p["first"]) for p in found):
        if held and held[2] == first != own and start == held[1] + 1:
            held = (held[0], last, first)
            continue
        if held:
            yield held
        held = (start, last, first)
    if held:
        yield held


def locate_repeats(words: Words, ids: list[Decimal], passages: list[list[dict] | None], window: int) -> list[np.ndarray]:
    """For each text, which words lie in a later occurrence of the slice's passages."""
    text = spell(words.hashes)
    bounds = np.concatenate([[0], np.cumsum(words.counts)]).tolist()
    earliest: dict[str, Decimal] = {}
    for at, own, found in zip(bounds, ids, passages):
        for start, last, first in joined_passages(found or [], own):
            phrase = text[3 * (at + start) : 3 * (at + last + window)]
            earliest[phrase] = min(first, earliest.get(phrase, first))
    automaton = ahocorasick.Automaton()
    for number, (phrase, first) in enumerate(earliest.items()):
        automaton.add_word(phrase, (len(phrase) // 3, first, number))
    automaton.make_automaton()
    covered = []
    for at, end, own in zip(bounds, bounds[1:], ids):
        edges, met = np.zeros(end - at + 1, np.int64), set()
        for letter, (length, first, phrase) in automaton.iter(text[3 * at : 3 * end]) if len(automaton) else ():
            stop = (letter + 1) // 3
            if own > first or phrase in met:
                edges[stop - length] += 1
                edges[stop] -= 1
            met.add(phrase)
        covered.append(np.cumsum(edges[:-1]) > 0)
    return covered


def cut_words(text: bytes, starts: np.ndarray, covered: np.ndarray) -> bytes:
    """A text without the covered words and the blanks after each."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
    places = np.append(starts, len(text))[edges].tolist()
    return b"".join(text[a:b] for a, b in zip([0, *places[1::2]], [*places[::2], len(text)]))


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """``docs`` without the words of every window that also starts earlier, plus n_words and n_removed.

    A window is ``window`` consecutive words of a document. It starts earlier
    if the same words start in a document with a smaller id or before it in
    the same document. All windows are judged on the texts as given. Null
    texts stay null and have no words; shorter texts are left alone. Rows
    without an id come last, and rows that share an id are ordered by a hash
    of their text. Rows that repeat both count as one document and stay alike.
    Existing columns n_words and n_removed are replaced.
    """

    def drop(plain: DataFrame, id_col: str, text_col: str) -> DataFrame:
        return _without_repeated_passages(plain, id_col, text_col, window)

    return under_plain_names(docs, (id_col, text_col), drop)


def _without_repeated_passages(docs: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    names = docs.columns
    keyed = docs.select(row_key(id_col, text_col).alias("_doc"), F.col(text_col).alias("_text"))

    def pack():
        press = zstandard.ZstdCompressor(level=3)
        return lambda texts: [[None if t is None else press.compress(t.encode()) for t in texts]]

    field = T.StructType([T.StructField("_packed", T.BinaryType())])
    whole = docs.select(*names, row_key(id_col, text_col).alias("_doc"))
    packed = with_text_columns(whole, text_col, field, pack, keep_text=False)
    passages = confirm_passages(keyed, packed.where(F.col("_packed").isNotNull()), window)
    found = passages.groupBy(F.col("doc").alias("_doc")).agg(
        F.collect_set(F.struct("start", "last", "first")).alias("_passages")
    )
    joined = packed.join(found, "_doc", "left")
    others = [c for c in names if c != text_col]
    added = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    schema = T.StructType([docs.schema[c] for c in others] + [T.StructField(text_col, T.StringType()), *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for part in slices(batch, "_packed", SLICE_BYTES // 4):
                texts = [t and unpack.decompress(t) for t in part.column("_packed").to_pylist()]
                words = read_words(texts)
                ids, passages = part.column("_doc").to_pylist(), part.column("_passages").to_pylist()
                covered = locate_repeats(words, ids, passages, window)
                starts = np.split(words.starts, np.cumsum(words.counts)[:-1])
                cut = [cut_words(t, s, c) if c.any() else t for t, s, c in zip(texts, starts, covered)]
                removed = [int(c.sum()) for c in covered]
                values = [pa.array(cut, pa.binary()).cast(pa.string()), pa.array(words.counts), pa.array(removed, pa.int64())]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), *values], names=schema.names)

    return joined.mapInArrow(run, schema).select(*names, "n_words", "n_removed")
