"""CSV report sink: one header-bearing CSV part per report folder.

Reports are small (one row per month, year or model), so a single writer
task is cheap; row-level outputs such as residuals are written in parallel
unless one file is asked for.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _flatten_for_csv(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) or f.dataType.typeName() == "vector":
            cols.append(F.to_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() != "vector"
                        else F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv_report(df: DataFrame, path: str, order_by: Sequence[str] = (), single_file: bool = True) -> str:
    """Overwrite ``path`` with the report as CSV with a header; returns the path.

    With ``order_by`` the rows are written ascending with NULLs first. With
    ``single_file`` the folder holds exactly one part file.
    """
    out = _flatten_for_csv(df)
    if order_by:
        out = out.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)
    return path


def write_csv_reports(reports: Mapping[str, tuple[DataFrame, Sequence[str], bool]], max_parallel: int = 4) -> list[str]:
    """Write several reports (path -> (table, sort columns, single file)) as concurrent Spark jobs.

    Small reports leave most of the cluster idle; submitting them together
    lets the scheduler run their stages side by side. Returns the paths.
    """
    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        futures = [pool.submit(write_csv_report, df, path, order, single)
                   for path, (df, order, single) in reports.items()]
        return [f.result() for f in futures]
