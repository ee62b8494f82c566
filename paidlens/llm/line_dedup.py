"""Removal of repeated runs of lines by winnowing.

A window is a run of three lines, or a shorter one of at least twenty words:
short lines recur by chance, long ones do not. Each window selects the
smallest of its line hashes as a fingerprint, so two documents that share a
window always share one.
A fingerprint that occurs at one place only cannot belong to a repeat. Around
the others whole windows are compared, so that a repeat is found even where
the earliest place of its fingerprint has other lines around it; neighbouring
windows add up to runs of any length.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paidlens.llm.columns import order_id, under_plain_names
from paidlens.sources.storage import stored

WINDOW_LINES = 3
WINDOW_WORDS = 20

# The same result stated for DuckDB: lines covered by a window that also
# starts earlier, of three consecutive non-blank lines or of one or two that
# have twenty words.
REPEATED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY place) AS place, line
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
                 generate_subscripts(string_split(text, chr(10)), 1) AS place FROM documents)
    WHERE regexp_matches(line, '[^ \\t-\\r]')
), counted AS (
    SELECT *, len(regexp_extract_all(line, '[^ \\t-\\r]+')) AS words FROM lines
), spans AS (
    SELECT doc_id, place, 1 AS size, [line] AS span FROM counted WHERE words >= 20
    UNION ALL
    SELECT a.doc_id, a.place, 2, [a.line, b.line]
    FROM counted a JOIN counted b ON b.doc_id = a.doc_id AND b.place = a.place + 1 WHERE a.words + b.words >= 20
    UNION ALL
    SELECT a.doc_id, a.place, 3, [a.line, b.line, c.line]
    FROM lines a JOIN lines b ON b.doc_id = a.doc_id AND b.place = a.place + 1
                 JOIN lines c ON c.doc_id = a.doc_id AND c.place = a.place + 2
), windows AS (
    SELECT doc_id, place, size, row_number() OVER (PARTITION BY span ORDER BY doc_id, place) AS nth FROM spans
), removed AS (
    SELECT DISTINCT doc_id, place + step AS place
    FROM windows, (VALUES (0), (1), (2)) steps(step) WHERE nth > 1 AND step < size
)
SELECT d.doc_id, coalesce(n, 0) AS n_lines, coalesce(r, 0) AS n_removed
FROM documents d
LEFT JOIN (SELECT doc_id, count(*) AS n FROM lines GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS r FROM removed GROUP BY doc_id) USING (doc_id)
"""


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once per row, also where inner functions read it for every element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _full_lines(lines: Column) -> Column:
    """Places, from 0, of the lines that hold a word."""
    return F.array_compact(F.transform(lines, lambda line, at: F.when(line.rlike("[^ \\t-\\r]"), at)))


def _windows_from(lines: Column, at: Column, window: int, least_words: int) -> Column:
    """The windows that start at a line, without those made up of shorter windows, which cover the same lines."""

    def words(start: int, size: int) -> Column:
        return reduce(add, [F.get(lines, at + k)["words"] for k in range(start, start + size)])

    def needed(size: int) -> Column:
        whole = words(0, size).isNotNull() if size == window else words(0, size) >= least_words
        return whole if size == 1 else whole & ((words(0, size - 1) < least_words) | (words(1, size - 1) < least_words))

    spans = [F.array(*[F.get(lines, at + k)["hash"] for k in range(size)]) for size in range(1, window + 1)]
    found = [F.when(needed(n), F.struct(at.alias("at"), span.alias("span"))) for n, span in enumerate(spans, 1)]
    return F.array_compact(F.array(*found))


def repeated_line_windows(docs: DataFrame, id_col: str, text_col: str, window: int, least_words: int) -> DataFrame:
    """(_id, _hash, at, size): windows of lines of a document that also start at an earlier place.

    Documents are ordered by id, then by a hash of their text. The windows are
    read several times, so they are stored: cutting and hashing the texts is
    most of the work.
    """
    keyed = docs.select(
        order_id(id_col).alias("_id"),
        F.xxhash64(text_col).alias("_hash"),
        F.transform(
            F.filter(F.split(text_col, "\n"), lambda line: line.rlike("[^ \\t-\\r]")),
            lambda line: F.struct(F.xxhash64(line).alias("hash"), F.regexp_count(line, F.lit("[^ \\t-\\r]+")).alias("words")),
        ).alias("lines"),
    ).where(F.size("lines") > 0)
    spans = _bound(
        F.col("lines"),
        lambda lines: F.flatten(
            F.transform(
                F.sequence(F.lit(0), F.size(lines) - 1), lambda at: _windows_from(lines, at, window, least_words)
            )
        ),
    )
    each = keyed.select("_id", "_hash", F.inline(spans)).select(
        "_id",
        "_hash",
        "at",
        F.size("span").alias("size"),
        F.array_min("span").alias("fingerprint"),
        (F.col("at") + F.array_position("span", F.array_min("span"))).alias("selected"),
        F.xxhash64("span").alias("content"),
        F.xxhash64(F.size("span"), F.reverse("span")).alias("check"),
    )
    each = stored(each, "line_windows")
    place = F.xxhash64("_id", "_hash", "selected")
    met = each.groupBy("fingerprint").agg(F.min(place).alias("low"), F.max(place).alias("high"))
    met = met.where("low < high").select("fingerprint")
    near = each.join(met, "fingerprint", "left_semi")
    first = near.groupBy("content", "check").agg(F.min(F.struct("_id", "_hash", "at")).alias("first"))
    later = F.struct("_id", "_hash", "at") > F.col("first")
    return near.join(first, ["content", "check"]).where(later).select("_id", "_hash", "at", "size")


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_LINES,
    least_words: int = WINDOW_WORDS,
) -> DataFrame:
    """``docs`` without later copies of runs of at least ``window`` lines or ``least_words`` words.

    A run counts as later if the same lines also start at an earlier place:
    in a document with a smaller id, or before it in the same document.
    Lines without a word are passed over when runs are compared and stay.
    ``n_lines`` counts the lines with a word, ``n_removed`` those deleted.
    Null texts stay null with counts of zero. Rows without an id come last;
    rows that repeat both id and text count as one document and stay alike.
    Existing columns with the names of the counts are replaced.
    """

    def drop(plain: DataFrame, id_col: str, text_col: str) -> DataFrame:
        return _without_repeated_lines(plain, id_col, text_col, window, least_words)

    return under_plain_names(docs, (id_col, text_col), drop)


def _without_repeated_lines(docs: DataFrame, id_col: str, text_col: str, window: int, least_words: int) -> DataFrame:
    windows = repeated_line_windows(docs, id_col, text_col, window, least_words)
    runs = windows.groupBy("_id", "_hash").agg(F.collect_set(F.struct("at", "size")).alias("_runs"))
    names = docs.columns
    joined = docs.select(*names, order_id(id_col).alias("_id"), F.xxhash64(text_col).alias("_hash"))
    joined = joined.join(runs, ["_id", "_hash"], "left")
    gone = F.array_distinct(
        F.flatten(F.transform("_runs", lambda run: F.sequence(run["at"], run["at"] + run["size"] - 1)))
    )

    def kept_text(lines: Column) -> Column:
        places = _bound(_full_lines(lines), lambda full: F.transform(gone, lambda g: full[g]))
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(kept, lambda at: lines[at]), "\n")

    lines = F.split(text_col, "\n")
    text = F.when(F.col("_runs").isNull(), F.col(text_col)).otherwise(_bound(lines, kept_text))
    return joined.select(
        *[text.alias(c) if c == text_col else F.col(f"`{c}`") for c in names],
        F.coalesce(F.size(_full_lines(lines)), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("_runs").isNull(), 0).otherwise(F.size(gone)).cast("long").alias("n_removed"),
    )
