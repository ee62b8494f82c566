"""Quality rules from repeated passages inside each text.

A suffix array over the words of every text, with the longest common
prefixes of neighbouring suffixes, finds all maximal repeated passages. The
rules limit the share of words that such passages cover and the length of
the longest one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paidlens.llm.columns import BLANKS, with_text_columns

MIN_WORDS = 20
MIN_REPEAT = 8
MAX_REPEATED_PERCENT = 30
MAX_LONGEST_REPEAT = 100
SYMBOLS = b"#*$%&|<>"

FIELDS = T.StructType(
    [
        T.StructField(name, T.LongType())
        for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")
    ]
)


def suffix_levels(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array by prefix doubling, with the ranks after each doubling.

    ``codes`` numbers the word at each position, differently in each text;
    ``ends`` holds where the position's text ends. Equal ranks at level j
    mean equal runs of 2**j words. Only positions whose run is still shared
    are sorted again.
    """
    size = len(codes)
    order = np.argsort(codes)
    rank = np.empty(size, np.int64)
    rank[order] = _group_starts(codes[order])
    levels, step = [rank], 1
    shared = _shared_slots(rank[order])
    while len(shared):
        rows = order[shared]
        after = rows + step
        inside = after < ends[rows]
        following = np.where(inside, rank[np.minimum(after, size - 1)] + 1, 0)
        key = rank[rows] * (size + 1) + following
        sort = np.argsort(key)
        rows, key = rows[sort], key[sort]
        order[shared] = rows
        rank = rank.copy()
        rank[rows] = shared[_group_starts(key)]
        levels.append(rank)
        shared = shared[_shared_slots(key)]
        step *= 2
    return order, levels


def _group_starts(values: np.ndarray) -> np.ndarray:
    """For sorted values, the slot at which each value's group begins."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return np.maximum.accumulate(np.where(first, np.arange(len(values)), 0))


def _shared_slots(values: np.ndarray) -> np.ndarray:
    """Slots of sorted values that equal a neighbour."""
    same = values[1:] == values[:-1]
    shared = np.zeros(len(values), bool)
    shared[1:] |= same
    shared[:-1] |= same
    return np.flatnonzero(shared)


def repeat_lengths(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words from each position that also start somewhere else in the same text."""
    longest = np.zeros(len(codes), np.int64)
    if len(codes) < 2:
        return longest
    order, levels = suffix_levels(codes, ends)
    near = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
    left, right = order[near], order[near + 1]
    common = np.zeros(len(near), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        inside = (a < ends[left]) & (b < ends[right])
        rank = levels[level]
        last = len(codes) - 1
        equal = inside & (rank[np.minimum(a, last)] == rank[np.minimum(b, last)])
        common += equal << level
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def _measure(texts: list) -> list[list[int]]:
    """The measures of ``FIELDS`` for a slice of texts, whose words share one suffix array."""
    raw = [(text or "").encode() for text in texts]
    words = [text.split() for text in raw]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    number: dict[bytes, int] = {}
    ids = np.fromiter(
        (number.setdefault(word, len(number)) for text in words for word in text), np.int64, int(bounds[-1])
    )
    owner = np.repeat(np.arange(len(words)), counts)
    repeats = repeat_lengths(owner * (len(number) + 1) + ids, bounds[1:][owner])
    starts = np.flatnonzero(repeats >= MIN_REPEAT)
    edges = np.zeros(len(ids) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + repeats[starts], -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
    longest = np.zeros(len(words), np.int64)
    np.maximum.at(longest, owner[starts], repeats[starts])
    blanks, dup_lines, symbols = BLANKS.encode(), [], []
    for text in raw:
        lines = [line for line in text.split(b"\n") if line.strip()]
        dup_lines.append(len(lines) - len(set(lines)))
        symbols.append(len(text) - len(text.translate(None, SYMBOLS)))
    chars = [len(t or "") - len(b) + len(b.translate(None, blanks)) for t, b in zip(texts, raw)]
    return [
        counts.tolist(), chars, symbols, dup_lines, (covered[bounds[1:]] - covered[bounds[:-1]]).tolist(), longest.tolist()
    ]


def measure_repetition(
    docs: DataFrame,
    text_col: str = "text",
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
    max_longest_repeat: int = MAX_LONGEST_REPEAT,
) -> DataFrame:
    """``docs`` with repetition measures and the verdict ``kept``.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (words
    inside passages of eight words or more that occur twice in the text),
    longest_repeat (words), base_failed (fewer than 20 words, or more than
    30% of the words repeated) and kept. A text is kept unless base_failed,
    its repeated share exceeds ``max_repeated_percent``, or its longest
    repeated passage exceeds ``max_longest_repeat`` words.

    A null text counts as one without words and is not kept. Repeated rows
    are judged alike, each on its own. Existing columns with these names are
    replaced; an empty table gives an empty result.
    """
    repeated = 100 * F.col("n_repeat_words")
    return (
        with_text_columns(docs, text_col, FIELDS, lambda: _measure)
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (repeated > 30 * F.col("n_words")))
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & (repeated <= max_repeated_percent * F.col("n_words"))
            & (F.col("longest_repeat") <= max_longest_repeat),
        )
    )
