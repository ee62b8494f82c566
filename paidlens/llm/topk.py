"""Exact search for the vectors with the largest inner products.

Term-at-a-time: a block of vectors is held as one list of weights per
dimension. Every non-zero component of a query adds its share to the scores
of the whole block, and only the best scores of each block leave the task.
Blocks of vectors and blocks of queries meet in a grid, so that neither side
is copied to every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP = 5
SCALE = 256
BLOCK_ROWS = 4096
QUERY_ROWS = 256
LAST_SCORE = 2**63 - 1


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows that have an id and a vector without null, NaN or infinite components."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).where(finite)
    return rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))


def _blocks(rows: DataFrame, size: int, prefix: str) -> DataFrame:
    """Rows of each partition packed into blocks: ids, and components by dimension, as bytes."""
    names = [f"{prefix}_ids", f"{prefix}_vectors", f"{prefix}_number"]

    def pack(ids: list, vectors: list, number: int) -> pa.RecordBatch:
        table = np.zeros((max(map(len, vectors)), len(ids)), "<f8")
        for column, row in enumerate(vectors):
            table[: len(row), column] = row
        arrays = [pa.array([np.array(ids, "<i8").tobytes()], pa.binary()), pa.array([table.tobytes()], pa.binary())]
        return pa.RecordBatch.from_arrays([*arrays, pa.array([number], pa.int64())], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, number = [], [], 0
        for batch in batches:
            ids += batch.column("id").to_pylist()
            vectors += batch.column("vector").to_pylist()
            while len(ids) >= size:
                yield pack(ids[:size], vectors[:size], number)
                ids, vectors, number = ids[size:], vectors[size:], number + 1
        if ids:
            yield pack(ids, vectors, number)

    return rows.mapInArrow(run, f"{names[0]} binary, {names[1]} binary, {names[2]} long")


def _whole(component: float) -> int:
    """floor(256 * x) of a component of any size."""
    return int(component) * SCALE if abs(component) >= 2**53 else math.floor(component * SCALE)


class Postings:
    """A block of vectors as whole-number weights by dimension.

    Vectors whose products might not fit 64 bits are kept apart and scored in
    Python's unbounded integers.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self.largest = np.abs(vectors).max(axis=0, initial=0.0) * SCALE + 1
        self.weights = np.floor(np.where(self.largest < 2.0**62, vectors, 0.0) * SCALE).astype(np.int64)

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Inner products with a query; those beyond 64 bits count as the largest or smallest such number."""
        scores, terms = np.zeros(len(self.ids), np.int64), np.flatnonzero(query[: len(self.vectors)])
        bound = (np.abs(query).max(initial=0.0) * SCALE + 1) * max(len(terms), 1)
        fits = bound < 2.0**62 / self.largest
        if fits.any():
            for term, weight in zip(terms.tolist(), np.floor(query[terms] * SCALE).astype(np.int64).tolist()):
                scores += weight * self.weights[term]
        for column in np.flatnonzero(~fits):
            exact = sum(_whole(query[term]) * _whole(self.vectors[term, column]) for term in terms)
            scores[column] = max(-LAST_SCORE, min(LAST_SCORE, exact))
        return scores


def best_of_block(scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` best scores; equal scores go to smaller ids."""
    places = np.arange(len(ids))
    if len(places) > top:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - top)[len(scores) - top])
    return places[np.lexsort((ids[places], -scores[places]))][:top]


def _grid(slots: int, queries: int, vectors: int) -> tuple[int, int]:
    """Rows for query blocks and columns for vector blocks, so that copying both sides moves the least."""
    rows = min(slots, max(1, round(math.sqrt(slots * queries / max(vectors, 1)))))
    return rows, max(1, slots // rows)


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", top: int = TOP
) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``top`` largest inner products over all other rows.

    Components become floor(256 * x) first, so scores are exact. ``queries``
    are rows of ``vectors``; a query never meets its own row, but rows that
    repeat its id are candidates like any other, and each repeated query row
    gets its own answers. Equal scores go to the smaller id. Where fewer
    rows exist, all are returned. Rows without an id and vectors that are null
    or hold a null, NaN or infinite component take no part. Vectors of
    different lengths are compared over the components they share. Scores
    beyond 64 bits count as the largest or smallest number of that size.
    """
    slots = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows, columns = _grid(slots, queries.count(), vectors.count())
    grid_row, grid_column = F.sequence(F.lit(0), F.lit(rows - 1)), F.sequence(F.lit(0), F.lit(columns - 1))
    place = lambda number, size: F.pmod(F.spark_partition_id() + F.col(number), F.lit(size)).alias("own")
    candidates = _blocks(usable_vectors(vectors, id_col, vector_col), BLOCK_ROWS, "c").select("*", place("c_number", columns))
    candidates = candidates.withColumn("row", F.explode(grid_row)).withColumn("slot", F.col("row") * columns + F.col("own"))
    asked = usable_vectors(queries, id_col, vector_col).coalesce(1 + slots // 8)
    asked = _blocks(asked, QUERY_ROWS, "q").select("*", F.monotonically_increasing_id().alias("block"), place("q_number", rows))
    asked = asked.withColumn("column", F.explode(grid_column)).withColumn("slot", F.col("own") * columns + F.col("column"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["block", "nth", "query_id", "own_score", "vec_id", "score"]
        for batch in batches:
            for part in batch.to_pylist():
                own, ids = np.frombuffer(part["q_ids"], "<i8"), np.frombuffer(part["c_ids"], "<i8")
                postings = Postings(np.frombuffer(part["c_vectors"], "<f8").reshape(-1, len(ids)), ids)
                found = []
                for nth, query in enumerate(np.frombuffer(part["q_vectors"], "<f8").reshape(-1, len(own)).T.copy()):
                    itself = min(LAST_SCORE, sum(_whole(x) ** 2 for x in query[np.flatnonzero(query)].tolist()))
                    scores = postings.scores(query)
                    best = best_of_block(scores, ids, top + 1)
                    found += [(part["block"], nth, int(own[nth]), itself, int(ids[b]), int(scores[b])) for b in best]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=names)

    pairs = candidates.join(asked, "slot").select("q_ids", "q_vectors", "block", "c_ids", "c_vectors")
    hits = pairs.mapInArrow(search, "block long, nth long, query_id long, own_score long, vec_id long, score long")
    # One more than asked for is kept, then the query's own row goes: the first with its id and its product with itself.
    query = Window.partitionBy("block", "nth")
    order = query.orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top + 1)
    itself = (F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("own_score"))
    ranked = ranked.withColumn("own_place", F.min(F.when(itself, F.col("place"))).over(query))
    passed = F.coalesce((F.col("place") > F.col("own_place")).cast("int"), F.lit(0))
    ranked = ranked.where(~F.col("place").eqNullSafe(F.col("own_place"))).withColumn("rank", F.col("place") - passed)
    return ranked.where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
