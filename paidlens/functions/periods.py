"""Column expressions for claim periods and procedure codes.

Everything here returns a ``Column`` built from built-in Spark functions, so
it stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int_part(text: Column, start: int, length: int, strict: bool, what: str) -> Column:
    part = F.substring(text, start, length)
    value = part.try_cast("int")
    if not strict:
        return value
    message = F.concat(F.lit(f"claim month {what} is not a whole number: '"), text, F.lit("'"))
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(message).cast("int")).otherwise(value)


def claim_year(month_text: str | Column = "claim_from_month", strict: bool = False) -> Column:
    """Characters 1-4 of the claim month read as an integer.

    Text that is not a whole number (``'n/a'``, ``'UNKNOWN'``, empty) gives
    NULL; with ``strict`` it fails the job instead. A missing value is NULL
    in both modes.
    """
    return _int_part(_col(month_text), 1, 4, strict, "year")


def claim_month(month_text: str | Column = "claim_from_month", strict: bool = False) -> Column:
    """Characters 6-7 of the claim month read as an integer.

    The separator and any suffix are ignored, so ``'2021-03-15'`` gives 3 and
    ``'202103'`` gives 3 (character 6 is ``'3'``). No range check: month 13
    stays 13. Unparseable text gives NULL, or fails the job with ``strict``.
    """
    return _int_part(_col(month_text), 6, 2, strict, "month")


def valid_calendar_month(year: str | Column = "year", month: str | Column = "month") -> Column:
    """True when year and month are present and the month lies in 1-12."""
    y, m = _col(year), _col(month)
    return y.isNotNull() & m.isNotNull() & m.between(1, 12)


def month_ordinal(year: str | Column = "year", month: str | Column = "month") -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return _col(year) * 12 + (_col(month) - 1)


def month_label(ordinal: str | Column) -> Column:
    """'YYYY-MM' text for a month ordinal made by :func:`month_ordinal`."""
    o = _col(ordinal)
    return F.format_string("%04d-%02d", F.floor(o / 12).cast("int"), (o % 12 + 1).cast("int"))


def clean_code(code: str | Column = "hcpcs_code") -> Column:
    """Procedure code with surrounding white space removed and letters upper-cased.

    Empty results become NULL so that blank codes never match or group as a code.
    """
    c = F.upper(F.btrim(_col(code), F.lit(" \t\n\x0b\f\r")))
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def month_start_epoch_days(year: str | Column, month: str | Column, months_ahead: int = 0) -> Column:
    """Days since 1970-01-01 of the first day of (year, month) plus ``months_ahead``.

    Works in calendar arithmetic only, so the session time zone never matters.
    """
    y, m = _col(year), _col(month)
    d = F.when(valid_calendar_month(y, m), F.make_date(y, m, F.lit(1)))
    if months_ahead:
        d = F.add_months(d, months_ahead)
    return F.unix_date(d)


def utc_day_start(ts: str | Column) -> Column:
    """00:00 UTC of the day holding ``ts``, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(86_400_000_000)))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of ``ts``, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
