"""Shared steps of the text operators: per-text columns and document keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Words are runs of characters other than the space and U+0009 to U+000D.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = "[ \\t-\\r]+"

LAST_ID = 2**63 - 1
SLICE_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of text, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = size = 0
    for row, length in enumerate(lengths):
        if row > start and size + length > limit:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length
    if batch.num_rows > start:
        yield batch.slice(start)


def under_plain_names(df: DataFrame, used: Sequence[str], operator: Callable[..., DataFrame]) -> DataFrame:
    """``operator(df, *used)`` while the columns of ``df`` have other names, which cannot clash or hold a dot.

    Columns that the operator adds replace those of the same name.
    """
    plain = {c: f"column{n}_" for n, c in enumerate(df.columns)}
    done = operator(df.toDF(*plain.values()), *(plain[c] for c in used))
    added = [c for c in done.columns if c not in plain.values()]
    kept = [F.col(plain[c]).alias(c) for c in df.columns if plain[c] in done.columns and c not in added]
    return done.select(*kept, *added)


def with_text_columns(
    df: DataFrame,
    text_col: str,
    fields: T.StructType,
    compute: Callable[[], Callable[[list], list[list]]],
    keep_text: bool = True,
) -> DataFrame:
    """Add columns computed from a text column in bounded slices.

    ``compute()`` runs once per task and returns a function from a list of
    texts (None where null) to one list per new column. A column of ``df``
    with the name of a new one is replaced. Without ``keep_text`` the text
    itself is left out of the result.
    """
    new = {f.name for f in fields}
    kept = [c for c in df.columns if c not in new and (keep_text or c != text_col)]
    out_names, text = [f"column{n}_" for n in range(len(kept))], "text_read_"
    source = df.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(kept, out_names)], F.col(f"`{text_col}`").alias(text))
    schema = T.StructType([source.schema[c] for c in out_names] + list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = compute()
        types = [_arrow_type(f.dataType) for f in fields]
        for batch in batches:
            for part in slices(batch, text):
                values = work(part.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in out_names] + [pa.array(v, t) for v, t in zip(values, types)],
                    names=[*out_names, *(f.name for f in fields)],
                )

    return source.mapInArrow(run, schema).toDF(*kept, *(f.name for f in fields))


def _arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow_type(kind.elementType))
    if isinstance(kind, T.StructType):
        return pa.struct([(f.name, _arrow_type(f.dataType)) for f in kind])
    return {
        T.LongType(): pa.int64(),
        T.IntegerType(): pa.int32(),
        T.DoubleType(): pa.float64(),
        T.BooleanType(): pa.bool_(),
        T.StringType(): pa.string(),
        T.BinaryType(): pa.binary(),
    }[kind]


def order_id(id_col: str) -> Column:
    """Document id for ordering; rows without one come last."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID))


def row_key(id_col: str, text_col: str) -> Column:
    """One number per document that sorts by id, then by a hash of the text, so that shared ids stay apart.

    A decimal rather than a struct, since Spark finds the least of numbers by hashing, of structs only by sorting.
    """
    wide = T.DecimalType(19, 0)
    content = F.shiftrightunsigned(F.xxhash64(text_col), 2)
    return (order_id(id_col).cast(wide) * F.lit(2**62).cast(wide) + content.cast(wide)).cast(T.DecimalType(38, 0))
