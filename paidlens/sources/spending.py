"""Readers for the spending tables, with role and type checks up front.

The fact table is read with the file's own schema. Before any other step
runs, the six role columns are checked: the job fails with a clear message
when one is missing or has a type that cannot be read as stated, instead of
failing half-way through a write.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Role column -> the Spark type it is read as.
SPENDING_ROLES: dict[str, T.DataType] = {
    "billing_provider_npi_num": T.StringType(),
    "hcpcs_code": T.StringType(),
    "claim_from_month": T.StringType(),
    "total_unique_beneficiaries": T.LongType(),
    "total_claims": T.LongType(),
    "total_paid": T.DoubleType(),
}

# Declared schema of the eight-column spending feed, for streaming reads.
SPENDING_SCHEMA = T.StructType(
    [
        T.StructField("billing_provider_npi_num", T.StringType()),
        T.StructField("servicing_provider_npi_num", T.StringType()),
        T.StructField("hcpcs_code", T.StringType()),
        T.StructField("claim_from_month", T.StringType()),
        T.StructField("total_unique_beneficiaries", T.LongType()),
        T.StructField("total_claims", T.LongType()),
        T.StructField("total_paid", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SPENDING_COLUMNS = [f.name for f in SPENDING_SCHEMA.fields]

CORRECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("correction_id", T.LongType()),
        T.StructField("billing_provider_npi_num", T.StringType()),
        T.StructField("servicing_provider_npi_num", T.StringType()),
        T.StructField("hcpcs_code", T.StringType()),
        T.StructField("claim_from_month", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("total_unique_beneficiaries", T.LongType()),
        T.StructField("total_claims", T.LongType()),
        T.StructField("total_paid", T.DoubleType()),
        T.StructField("reason", T.StringType()),
        T.StructField("corrected_at", T.TimestampType()),
    ]
)


class SchemaCheckError(ValueError):
    """A role column is missing or cannot be read as its stated type."""


def _readable_as(actual: T.DataType, wanted: T.DataType) -> bool:
    if isinstance(wanted, T.StringType):
        return isinstance(actual, (T.StringType, T.VarcharType, T.CharType))
    if isinstance(wanted, T.LongType):
        return isinstance(actual, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    if isinstance(wanted, T.DoubleType):
        return isinstance(actual, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                                   T.FloatType, T.DoubleType, T.DecimalType))
    if isinstance(wanted, T.TimestampType):
        return isinstance(actual, (T.TimestampType, T.TimestampNTZType))
    return actual == wanted


def check_roles(df: DataFrame, roles: Mapping[str, T.DataType], names: Mapping[str, str] | None = None) -> None:
    """Raise :class:`SchemaCheckError` unless every role column exists with a usable type.

    ``names`` maps a role to the column that plays it when the file uses other
    names (for example upper-case ones).
    """
    names = names or {}  # upper and lower case are not told apart
    fields = {f.name.lower(): f.dataType for f in df.schema.fields}
    problems = []
    for role, wanted in roles.items():
        column = names.get(role, role).lower()
        if column not in fields:
            problems.append(f"missing column {column!r} for role {role}")
        elif not _readable_as(fields[column], wanted):
            problems.append(f"column {column!r} has type {fields[column].simpleString()}, "
                            f"cannot be read as {wanted.simpleString()}")
    if problems:
        raise SchemaCheckError("; ".join(problems))


def conform(df: DataFrame, roles: Mapping[str, T.DataType], names: Mapping[str, str] | None = None,
            keep: Sequence[str] = ()) -> DataFrame:
    """Check the roles, then select them under their role names and types."""
    check_roles(df, roles, names)
    names = names or {}
    cols = [F.col(names.get(r, r)).cast(t).alias(r) for r, t in roles.items()]
    cols += [F.col(c) for c in keep if c not in roles]
    return df.select(*cols)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def load_spending_table(spark: SparkSession, path: str, names: Mapping[str, str] | None = None) -> DataFrame:
    """The six role columns of the spending table, every row unchanged.

    Fails before returning rows when a role column is missing or mistyped.
    """
    return conform(spark.read.parquet(path), SPENDING_ROLES, names)


def spending_rows(df: DataFrame) -> DataFrame:
    """``df`` as the eight columns of the spending feed, after the role check.

    Upper and lower case of column names are not told apart. A published file
    may lack the servicing provider and the load time; they are then null.
    """
    present = {c.lower() for c in df.columns}
    for column, kind in (("servicing_provider_npi_num", "string"), ("loaded_at", "timestamp")):
        if column not in present:
            df = df.withColumn(column, F.lit(None).cast(kind))
    roles = dict(SPENDING_ROLES)
    roles["servicing_provider_npi_num"] = T.StringType()
    roles["loaded_at"] = T.TimestampType()
    return conform(df, roles).select(*SPENDING_COLUMNS)


def read_spending(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table ``provider_spending`` of a data folder as :func:`spending_rows`."""
    return spending_rows(read_table(spark, base_dir, "provider_spending"))


def read_providers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "providers")


def read_procedure_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "procedure_codes")


def read_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_table(spark, base_dir, "spending_corrections")
    roles = {f.name: f.dataType for f in CORRECTIONS_SCHEMA.fields}
    return conform(df, roles)
