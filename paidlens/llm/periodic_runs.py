"""Periodic runs: stretches of words that repeat with a fixed period.

Suffixes that begin with the same words form classes. Neighbours in the
suffix array are united from the longest common prefix down, and every class
keeps its positions in order. Two positions that become neighbours in a class
at a distance within their common prefix are one period apart; if no earlier
pair holds the same stretch, it starts a run. No position lies between them,
so the distance is the smallest period, and each run is found exactly once.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from paidlens.llm.columns import with_text_columns
from paidlens.llm.quality import suffix_levels

MIN_RUN_WORDS = 24
MIN_PERIODS = 3

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def common_prefixes(codes: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the suffix array that share ``least`` words or more, and how many they share."""
    order, levels = suffix_levels(codes, ends) if len(codes) > 1 else (codes, [codes])
    top = least.bit_length() - 1
    if len(levels) <= top:
        return (np.zeros(0, np.int64),) * 3
    near = np.flatnonzero(levels[top][order[1:]] == levels[top][order[:-1]])
    left, right, last = order[near], order[near + 1], len(codes) - 1
    common = np.zeros(len(near), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        inside = (a < ends[left]) & (b < ends[right])
        common += (inside & (levels[level][np.minimum(a, last)] == levels[level][np.minimum(b, last)])) << level
    long = common >= least
    return left[long], right[long], common[long]


def periodic_runs(
    codes: np.ndarray, ends: np.ndarray, min_words: int = MIN_RUN_WORDS, min_periods: int = MIN_PERIODS
) -> list[tuple[int, int, int]]:
    """(start, length, period) of all maximal runs, in no order.

    ``codes`` numbers the word at each position, differently in each text;
    ``ends`` holds where the position's text ends. A run has at least
    ``min_words`` words and ``min_periods`` (2 or more) periods.
    """
    # A run of n words and period p has n - p words in common with itself one period on.
    least = min(max(min_words - p, (min_periods - 1) * p) for p in range(1, min_words + 1))
    left, right, common = common_prefixes(codes, ends, least)
    falling = np.argsort(-common, kind="stable")
    parent = {p: p for p in np.union1d(left, right).tolist()}
    members = {p: [p] for p in parent}
    words, runs = codes.tolist(), []

    def root(at: int) -> int:
        while parent[at] != at:
            parent[at] = at = parent[parent[at]]
        return at

    def seed(first: int, second: int, shared: int) -> None:
        period = second - first
        if shared + period >= max(min_words, min_periods * period) and (first == 0 or words[first - 1] != words[second - 1]):
            runs.append((first, shared + period, period))

    for a, b, shared in zip(left[falling].tolist(), right[falling].tolist(), common[falling].tolist()):
        a, b = root(a), root(b)
        if len(members[a]) < len(members[b]):
            a, b = b, a
        parent[b] = a
        held, new = members[a], members.pop(b)
        places = [bisect_left(held, position) for position in new]
        for k, (position, at) in enumerate(zip(new, places)):
            if at and (k == 0 or new[k - 1] < held[at - 1]):
                seed(held[at - 1], position, shared)
            if at < len(held) and (k + 1 == len(new) or new[k + 1] > held[at]):
                seed(position, held[at], shared)
        for position in new:
            insort(held, position)
    return runs


def _collapse(texts: list, min_words: int, min_periods: int) -> list[list]:
    """Collapsed text, word count, runs and strongest run of each text of a slice."""
    words = [(text or "").encode().split() for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for text in words for w in text), np.int64, int(bounds[-1]))
    owner = np.repeat(np.arange(len(words)), counts)
    found: list[list[tuple[int, int, int]]] = [[] for _ in words]
    for start, length, period in periodic_runs(owner * (len(number) + 1) + ids, bounds[1:][owner], min_words, min_periods):
        found[owner[start]].append((int(start - bounds[owner[start]]), length, period))
    kept, strongest = [], []
    for text, given, runs in zip(words, texts, found):
        runs.sort(key=lambda run: (run[0], run[2]))
        edges = np.zeros(len(text) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        left = [text[at] for at in np.flatnonzero(np.cumsum(edges[:-1]) == 0)] if runs else text
        kept.append(None if given is None else b" ".join(left).decode())
        strongest.append(min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2])) if runs else None)
    return [kept, counts.tolist(), found, strongest]


def collapse_periodic_runs(
    docs: DataFrame, text_col: str = "text", min_words: int = MIN_RUN_WORDS, min_periods: int = MIN_PERIODS
) -> DataFrame:
    """``docs`` with every periodic run cut down to its first period.

    A run is a stretch of consecutive words in which words ``period`` apart
    are the same, that cannot be made longer, and whose period is the
    smallest it has. It has at least ``min_words`` words and ``min_periods``
    periods. The text keeps the words that no run holds after its first
    period, joined by single spaces.

    Adds n_words, ``runs`` (start, length and period in words, by start, then
    period) and ``strongest_run``, the one with the most periods, the first of
    equals. A null text stays null and has no words or runs; ``strongest_run``
    is null where there are none. Repeated rows are each returned; an empty
    table gives an empty result. Existing columns with these names are
    replaced.
    """
    fields = T.StructType(
        [
            T.StructField("_collapsed", T.StringType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("runs", T.ArrayType(RUN)),
            T.StructField("strongest_run", RUN),
        ]
    )
    made = with_text_columns(docs, text_col, fields, lambda: lambda texts: _collapse(texts, min_words, min_periods), keep_text=False)
    return made.withColumnRenamed("_collapsed", text_col)
