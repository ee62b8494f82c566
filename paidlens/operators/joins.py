"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension at or under this many rows is shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 200_000

# Keys with the most rows whose attributes are shipped to every task where the dimension is larger.
HOT_KEYS = 100


def is_small(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``dim`` holds at most ``max_rows`` rows, counted no further than that."""
    return dim.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only when it holds at most ``max_rows`` rows.

    Larger dimensions are left to a shuffled join (with adaptive execution
    splitting skewed partitions), so the broadcast never grows with the data.
    The row count of a plain Parquet dimension comes from file footers.
    """
    return F.broadcast(dim) if is_small(dim, max_rows) else dim


def attach_attributes(rows: DataFrame, dim: DataFrame, key: str, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every row with the columns of ``dim`` for its ``key``, NULL where there are none.

    A small ``dim`` is broadcast. Beyond ``max_rows`` the rows are shuffled by
    key, except those of the most frequent keys and those without a key: these
    stay where they are and meet the few ``dim`` rows they need. ``dim`` has
    one row per key.
    """
    if is_small(dim, max_rows):
        return rows.join(F.broadcast(dim), key, "left")
    frequent = rows.where(F.col(key).isNotNull()).agg(F.expr(f"approx_top_k(`{key}`, {HOT_KEYS})").alias("top")).first()["top"]
    hot = F.col(key).isin([entry["item"] for entry in frequent])
    stay = F.coalesce(hot, F.lit(True))
    staying = rows.where(stay).join(F.broadcast(dim.where(hot)), key, "left")
    return staying.unionByName(rows.where(~stay).join(dim, key, "left"))
