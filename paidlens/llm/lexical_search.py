"""Ranked lexical search: each query's documents with the largest weighted term overlap, exactly.

A document is an impact vector: one saturated frequency per term, which grows
with the term's occurrences and shrinks with the document's length. Vectors
are ordered by their norm and searched in buckets, the longest first. By the
Cauchy-Schwarz inequality a bucket's largest norm bounds every score in it,
so a bucket below a query's tenth best score is passed over whole. Inside a
bucket only documents with one of the query's heaviest terms can still get
there; their coordinates for these terms, and the norm of what is left, bound
their scores again. The survivors are scored in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paidlens.llm.columns import LAST_ID, order_id, slices, with_text_columns
from paidlens.sources.storage import stored

TOP = 10
BUCKET_ROWS = 8192
BLOCK_TERMS = 1_000_000  # query terms that one pass over the documents answers
HEAD_SHARE = 0.02  # longest vectors, which are searched first
SLACK = 1 + 1e-9  # of bounds in floating point, so that rounding never drops a document

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, with repeats."""
    return (text or b"").translate(TERM_BYTES).split()


class QueryBlock(NamedTuple):
    """Some queries and the numbers of their terms."""

    number: dict[bytes, int]
    queries: dict[int | None, list[int]]


def query_blocks(queries: DataFrame, id_col: str, text_col: str, limit: int = BLOCK_TERMS) -> Iterator[QueryBlock]:
    """The queries with their distinct terms, in blocks of about ``limit`` terms."""
    fields = T.StructType([T.StructField("_terms", T.ArrayType(T.BinaryType()))])
    split = with_text_columns(
        queries.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), "text", fields,
        lambda: lambda texts: [[terms_of(t and t.encode()) for t in texts]], keep_text=False,
    )
    rows = split.select("id", F.explode("_terms").alias("term")).distinct().orderBy("id", "term")
    block, size = QueryBlock({}, {}), 0
    for row in rows.toLocalIterator():
        if size >= limit and row["id"] not in block.queries:
            yield block
            block, size = QueryBlock({}, {}), 0
        term = block.number.setdefault(bytes(row["term"]), len(block.number))
        block.queries.setdefault(row["id"], []).append(term)
        size += 1
    if size:
        yield block


def _lists(values: np.ndarray, sizes: list[int] | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def term_frequencies(docs: DataFrame, id_col: str, text_col: str, number: Broadcast) -> DataFrame:
    """(id, n_terms, terms, times): the length of each document with terms, and how often it has those in ``number``."""
    source = docs.select(order_id(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = number.value.get
        for batch in batches:
            for part in slices(batch, "text"):
                found = [terms_of(text) for text in part.column("text").cast(pa.binary()).to_pylist()]
                rows = [row for row, terms in enumerate(found) if terms]
                met = [Counter(map(find, found[row])) for row in rows]
                for counts in met:
                    counts.pop(None, None)
                columns = [
                    part.column("id").take(pa.array(rows, pa.int64())),
                    pa.array([len(found[row]) for row in rows], pa.int64()),
                    *(
                        _lists(np.fromiter((v for c in met for v in side(c)), np.int32), [len(c) for c in met])
                        for side in (dict.keys, dict.values)
                    ),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_terms", "terms", "times"])

    return source.mapInArrow(run, "id long, n_terms long, terms array<int>, times array<int>")


def term_weights(frequencies: DataFrame, terms: int, documents: int) -> np.ndarray:
    """The weight of each term number: larger the fewer documents hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(terms, np.int64)
        for batch in batches:
            held += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=terms)
        met = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(held[met])], names=["term", "held"])

    held = frequencies.select("terms").mapInArrow(count, "term long, held long").groupBy("term").agg(F.sum("held").alias("held"))
    weights = np.zeros(terms, np.int64)
    for row in held.toLocalIterator():
        weights[row["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["held"] + 1)))
    return weights


def impact_vectors(frequencies: DataFrame, documents: int, total_terms: int) -> DataFrame:
    """(id, norm, terms, impacts) of the documents that hold a query term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times = batch.column("times").flatten().to_numpy().astype(np.int64)
            sizes = np.diff(batch.column("terms").offsets.to_numpy())
            length = 100 - 90 + (90 * batch.column("n_terms").to_numpy() * documents) // total_terms
            impacts = (1_000_000_000 * times) // (1000 * times + 8 * np.repeat(length, sizes))
            norm = np.sqrt(np.add.reduceat(impacts.astype(float) ** 2, np.cumsum(sizes) - sizes)) if len(sizes) else sizes
            columns = [batch.column("id"), pa.array(norm, pa.float64()), batch.column("terms"), _lists(impacts, sizes)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "norm", "terms", "impacts"])

    return frequencies.where(F.size("terms") > 0).mapInArrow(run, "id long, norm double, terms array<int>, impacts array<long>")


class Query:
    """One query: its terms from the heaviest down, and the best documents so far."""

    def __init__(self, terms: list[int], weights: np.ndarray, top: int, least: int):
        order = np.array(terms, np.int64)
        self.terms = order[np.argsort(-weights[order], kind="stable")]
        self.weights = weights[self.terms]
        squares = self.weights.astype(float) ** 2
        self.rest = np.sqrt(np.append(np.cumsum(squares[::-1])[::-1], 0.0))  # norm of the terms from each place on
        self.top, self.least = top, least
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Keep the best of these documents and those so far; equal scores go to smaller ids."""
        fit = scores >= max(1, self.least)
        ids, scores = np.append(self.ids, ids[fit]), np.append(self.scores, scores[fit])
        best = np.lexsort((ids, -scores))[: self.top]
        self.ids, self.scores = ids[best], scores[best]
        if len(best) == self.top:
            self.least = int(self.scores[-1])


class Bucket:
    """Impact vectors of similar norm, by document and by term."""

    def __init__(self, part: pa.RecordBatch):
        self.ids, self.norms = part.column("id").to_numpy(), part.column("norm").to_numpy()
        self.terms, self.impacts = (part.column(c).flatten().to_numpy() for c in ("terms", "impacts"))
        self.sizes = np.diff(part.column("terms").offsets.to_numpy()).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.longest = float(self.norms.max())
        order = np.argsort(self.terms, kind="stable")
        self.by_term = self.terms[order]
        self.rows = np.repeat(np.arange(len(self.ids)), self.sizes)[order]
        self.values = self.impacts[order].astype(float)

    def search(self, query: Query, table: np.ndarray) -> None:
        """Add the bucket's best documents to a query. ``table`` has a zero for each term and is left so."""
        if query.rest[0] * self.longest * SLACK < query.least:
            return
        # Documents without any of the first ``heavy`` terms score too little.
        heavy = int(np.argmax(query.rest * self.longest * SLACK < max(query.least, 1)))
        products, squares = np.zeros(len(self.ids)), np.zeros(len(self.ids))
        lows, highs = (np.searchsorted(self.by_term, query.terms[:heavy], side) for side in ("left", "right"))
        for weight, low, high in zip(query.weights[:heavy].tolist(), lows.tolist(), highs.tolist()):
            rows, values = self.rows[low:high], self.values[low:high]
            products[rows] += weight * values
            squares[rows] += values * values
        bounds = (products + query.rest[heavy] * np.sqrt(np.maximum(self.norms**2 - squares, 0))) * SLACK
        least = float(max(query.least, 1))
        if heavy == len(query.terms) and len(products) > query.top:  # then the products are the scores
            place = len(products) - query.top
            least = max(least, float(np.partition(products, place)[place]))
        survivors = np.flatnonzero((products > 0) & (bounds >= least))
        if len(survivors):
            table[query.terms] = query.weights
            sizes = self.sizes[survivors]
            firsts = np.cumsum(sizes) - sizes
            at = np.arange(sizes.sum()) + np.repeat(self.starts[survivors] - firsts, sizes)
            scores = np.add.reduceat(table[self.terms[at]] * self.impacts[at], firsts)
            table[query.terms] = 0
            query.add(self.ids[survivors], scores)


def search_vectors(vectors: DataFrame, queries: Broadcast, weights: np.ndarray, least: dict, top: int) -> DataFrame:
    """(query_id, id, score): the best documents of each partition that reach ``least``, the score each query has already."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = {i: Query(terms, weights, top, least.get(i, 0)) for i, terms in queries.value.items()}
        table = np.zeros(len(weights), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, BUCKET_ROWS):
                bucket = Bucket(batch.slice(start, BUCKET_ROWS))
                for query in asked.values():
                    bucket.search(query, table)
        names = [i for i, query in asked.items() for _ in range(len(query.ids))]
        ids, scores = ([v for q in asked.values() for v in side(q).tolist()] for side in (lambda q: q.ids, lambda q: q.scores))
        columns = [pa.array(values, pa.int64()) for values in (names, ids, scores)]
        yield pa.RecordBatch.from_arrays(columns, names=["query_id", "id", "score"])

    return vectors.select("id", "norm", "terms", "impacts").mapInArrow(run, "query_id long, id long, score long")


def _answer(docs: DataFrame, block: QueryBlock, id_col: str, text_col: str, top: int) -> DataFrame | None:
    """The best documents for the queries of one block; None if no document holds a term."""
    spark = docs.sparkSession
    frequencies = stored(
        term_frequencies(docs, id_col, text_col, spark.sparkContext.broadcast(block.number)), "term_frequencies"
    )
    documents, total = frequencies.agg(F.count("*"), F.sum("n_terms")).first()
    if not documents:
        return None
    weights = term_weights(frequencies, len(block.number), documents)
    vectors = impact_vectors(frequencies, documents, total)
    longest_first = vectors.repartitionByRange(F.desc("norm"), F.xxhash64("id")).sortWithinPartitions(F.desc("norm"))
    vectors = stored(longest_first, "impact_vectors")
    head = vectors.agg(F.percentile_approx("norm", 1 - HEAD_SHARE)).first()[0] or 0.0
    queries = spark.sparkContext.broadcast(block.queries)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")

    def best(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    first = stored(best(search_vectors(vectors.where(F.col("norm") >= head), queries, weights, {}, top)), "longest_found")
    least = {r["query_id"]: r["score"] for r in first.where(F.col("rank") == top).toLocalIterator()}
    others = search_vectors(vectors.where(F.col("norm") < head), queries, weights, least, top)
    return best(first.drop("rank").union(others))


def ranked_documents(
    docs: DataFrame,
    queries: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    top: int = TOP,
) -> DataFrame:
    """(query id, rank, document id, score): each query's ``top`` best documents with a score above 0.

    A term's weight falls with the number of documents that hold it; its share
    in a document saturates with its occurrences and falls with the document's
    length. A query's score sums weight times share over its distinct terms.
    All documents are searched, and equal scores go to the smaller id.

    Null and empty texts hold no terms: such documents are not counted, and
    such queries get no rows. Query rows that share an id are one query.
    Repeated documents are ranked each on their own; those without an id come
    last among equals. Empty tables give an empty result.
    """
    found = None
    for block in query_blocks(queries, query_id_col, query_text_col):
        part = _answer(docs, block, id_col, text_col, top)
        if part is None:
            break
        found = part if found is None else found.union(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "query_id long, id long, score long, rank int")
    doc = F.when(F.col("id") != LAST_ID, F.col("id"))
    return found.select(F.col("query_id").alias(query_id_col), "rank", doc.alias(id_col), "score")
