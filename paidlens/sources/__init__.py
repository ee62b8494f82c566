"""Sources and sinks: checked Parquet readers, the CSV report sink, shared storage."""

from paidlens.sources.reports import write_csv_report
from paidlens.sources.spending import (
    CORRECTIONS_SCHEMA,
    SPENDING_COLUMNS,
    SPENDING_ROLES,
    SPENDING_SCHEMA,
    SchemaCheckError,
    check_roles,
    load_spending_table,
    read_corrections,
    read_procedure_codes,
    read_providers,
    read_spending,
    read_table,
)

__all__ = [
    "write_csv_report",
    "CORRECTIONS_SCHEMA",
    "SPENDING_COLUMNS",
    "SPENDING_ROLES",
    "SPENDING_SCHEMA",
    "SchemaCheckError",
    "check_roles",
    "load_spending_table",
    "read_corrections",
    "read_procedure_codes",
    "read_providers",
    "read_spending",
    "read_table",
]
