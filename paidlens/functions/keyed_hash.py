"""Repeatable per-row random numbers derived from the row key.

``keyed_unit`` maps a key to a number in [0, 1) from the first 32 bits of an
MD5 digest of ``'<seed>|<salt>|<part1>|<part2>|...'``. The value depends only
on the key text, never on partitioning or task order, so samples and splits
drawn from it are identical on every run and every cluster size. Different
salts give independent draws (a sample and a split must not share one).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def keyed_unit(parts: Sequence[str | Column], salt: str, seed: int = 42) -> Column:
    """Number in [0, 1) from the salted MD5 of the key parts; NULL parts count as ''."""
    cols = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit("")) for p in parts]
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(salt), *cols))
    top32 = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return top32 / F.lit(TWO_POW_32)


def keyed_unit_sql(parts: Sequence[str], salt: str, seed: int = 42) -> str:
    """The same number as a DuckDB expression, for oracle queries."""
    joined = " || '|' || ".join(f"coalesce(CAST({p} AS VARCHAR), '')" for p in parts)
    digest = f"md5('{seed}|{salt}|' || {joined})"
    return f"(CAST(('0x' || substring({digest}, 1, 8)) AS BIGINT) / 4294967296.0)"
