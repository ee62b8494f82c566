"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

Fifteen bit masks, one for each non-zero vector over four bits, are laid out
so that any three differing bits miss at least one mask. Two fingerprints
within three bits therefore agree under some mask, and no link is lost.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paidlens.llm.columns import order_id, under_plain_names, with_text_columns
from paidlens.operators.graph import connected_components
from paidlens.operators.joins import broadcast_if_small
from paidlens.sources.storage import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
DENSE_BUCKET = 2_000


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64 bits: each is set if more than half of the shingle hashes have it set; 0 without words."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    starts, size = ends - lengths, min(words, len(tokens))
    digest, count = xxhash.xxh64_intdigest, len(tokens) - size + 1
    bits = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        spans = zip(starts[at : min(at + (1 << 16), count)].tolist(), ends[at + size - 1 :].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > count, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, text_col: str = "text", words: int = SHINGLE_WORDS, keep_text: bool = True):
    """``docs`` with ``fingerprint``, a signed 64-bit column holding the fingerprint's bits."""

    def compute():
        return lambda texts: [np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64)]

    field = T.StructType([T.StructField("fingerprint", T.LongType())])
    return with_text_columns(docs, text_col, field, compute, keep_text)


def covering_masks(max_bits: int) -> list[int]:
    """Signed 64-bit masks of which any ``max_bits`` bits miss at least one.

    Bit i carries a non-zero vector of max_bits + 1 bits; mask v holds the
    bits whose vector has an odd overlap with v. Fewer vectors than
    dimensions always leave some v with an even overlap with each of them.
    """
    top = 1 << (max_bits + 1)
    masks = []
    for v in range(1, top):
        mask = sum(1 << i for i in range(64) if ((1 + i % (top - 1)) & v).bit_count() % 2)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def _dense_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints of crowded buckets, without comparing all pairs.

    Every fingerprint marks all points within ``far`` bits. If one of those
    marking a point lies within ``near`` bits of it, where near + far is the
    largest distance, all others that mark it are linked to that one. Any two
    fingerprints to be linked share such a point.
    """
    far = min(2, max_bits)
    near = max_bits - far
    flips = {0}
    for _ in range(far):
        flips |= {f ^ (1 << i) for f in flips for i in range(64)}
    signed = [f - (1 << 64) if f >> 63 else f for f in sorted(flips)]
    points = prints.select("print", F.explode(F.array(*map(F.lit, signed))).alias("flip"))
    points = points.select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("point"), "flip")
    hub = F.min(F.when(F.bit_count("flip") <= near, F.col("print")))
    hubs = points.groupBy("point").agg(hub.alias("hub"), F.count("*").alias("n"))
    hubs = hubs.where(F.col("hub").isNotNull() & (F.col("n") > 1)).drop("n")
    return points.join(hubs, "point").where("print != hub").select(F.col("print").alias("a"), F.col("hub").alias("b"))


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, dense_bucket: int = DENSE_BUCKET) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints ``print`` within ``max_bits`` (1 to 4) bits."""
    masks = F.array(*map(F.lit, covering_masks(max_bits)))
    keys = prints.select("print", F.posexplode(masks).alias("table", "mask"))
    keys = keys.select("print", "table", F.col("print").bitwiseAND(F.col("mask")).alias("key"))
    sizes = keys.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1")
    met = cut_lineage(keys.join(sizes, ["table", "key"]))
    small, dense = met.where(F.col("n") <= dense_bucket), met.where(F.col("n") > dense_bucket)
    other = small.select("table", "key", F.col("print").alias("b"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    links = small.withColumnRenamed("print", "a").join(other, ["table", "key"]).where(close).select("a", "b")
    if dense.isEmpty():
        return links.distinct()
    return links.union(_dense_links(dense.select("print").distinct(), max_bits)).distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: its id, fingerprint and component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; component_id is the smallest id that links reach. Texts without
    words, nulls included, have fingerprint zero and are linked like any
    other. Rows without an id count as the largest id. Repeated rows are
    returned as often as they occur.
    """
    marked = add_fingerprints(docs.select(id_col, text_col), text_col, words, keep_text=False)
    marked = cut_lineage(marked)
    first = F.min(order_id(id_col)).alias("first_id")
    prints = cut_lineage(marked.groupBy(F.col("fingerprint").alias("print")).agg(first))
    groups = connected_components(fingerprint_links(prints.select("print"), max_bits))
    grouped = prints.join(groups.withColumnRenamed("node", "print"), "print", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "print"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select(F.col("print").alias("fingerprint"), "component_id")
    return marked.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents of ``docs`` that have the smallest id of their group.

    An id names one document: rows that repeat a kept id stay with it. Only
    the ids that go are compared with the documents, so the texts stay where
    they are unless these ids are too many to send to every task.
    """

    def keep(plain: DataFrame, id_col: str, text_col: str) -> DataFrame:
        groups = near_duplicate_groups(plain, id_col, text_col, **options)
        first = F.max(F.col("component_id") == order_id(id_col)).alias("first")
        gone = cut_lineage(groups.groupBy(order_id(id_col).alias("gone")).agg(first).where(~F.col("first")).select("gone"))
        return plain.join(broadcast_if_small(gone), order_id(id_col) == F.col("gone"), "left_anti")

    return under_plain_names(docs, (id_col, text_col), keep)
