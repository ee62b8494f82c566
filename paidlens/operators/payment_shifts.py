"""Months in which a provider's payments moved to a lasting new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paidlens.functions.money import dollars, money_units
from paidlens.functions.periods import month_label, month_ordinal, valid_calendar_month
from paidlens.operators.features import parse_period

LEAST_MONTHS = 6
PENALTY = 3.0


def best_cuts(values: np.ndarray, least: int = LEAST_MONTHS, penalty: float = PENALTY) -> list[int]:
    """Where to cut one series; see :func:`best_cuts_of_each`."""
    return best_cuts_of_each(values[np.newaxis], least, penalty)[0]


def best_cuts_of_each(series: np.ndarray, least: int = LEAST_MONTHS, penalty: float = PENALTY) -> list[list[int]]:
    """Where to cut each series so that squared deviations from the level of each stretch, plus a cost per cut, are least.

    ``series`` has one row per series, all of one length, which are worked on
    together. The cost of a cut is ``penalty`` x ln(n) x half the mean squared
    difference of neighbours. Stretches have at least ``least`` values. Equal
    sums go to fewer cuts, then to earlier ones.
    """
    count, size = series.shape
    if size < 2 * least:
        return [[] for _ in range(count)]
    centred = series - series.mean(axis=1, keepdims=True)
    sums, squares = (np.pad(np.cumsum(v, axis=1), ((0, 0), (1, 0))) for v in (centred, centred**2))
    cost = penalty * np.log(size) * (np.diff(series, axis=1) ** 2).mean(axis=1, keepdims=True) / 2
    slack = 1e-10 * squares[:, -1:]
    rows = np.arange(count)
    best, cuts, then = np.full((count, size + 1), np.inf), np.zeros((count, size + 1), int), np.zeros((count, size + 1), int)
    for start in range(size - least, -1, -1):
        ends = np.append(np.arange(start + least, size - least + 1), size)
        spread = squares[:, ends] - squares[:, [start]] - (sums[:, ends] - sums[:, [start]]) ** 2 / (ends - start)
        total = spread + np.where(ends < size, cost + best[:, ends], 0.0)
        near = total <= total.min(axis=1, keepdims=True) + slack
        needed = np.where(near, np.where(ends < size, cuts[:, ends] + 1, 0), size)
        pick = needed.argmin(axis=1)
        best[:, start], cuts[:, start], then[:, start] = total[rows, pick], needed[rows, pick], ends[pick]
    return [_followed(row) for row in then.tolist()]


def _followed(then: list[int]) -> list[int]:
    """The cuts of one series, each leading to the next, up to its end."""
    found, at = [], then[0]
    while at < len(then) - 1:
        found.append(at)
        at = then[at]
    return found


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _cuts(series: pd.Series) -> pd.Series:
    found = [
        pd.Series(best_cuts_of_each(np.stack(alike.to_list()).astype(float)), index=alike.index)
        for _, alike in series.groupby(series.map(len))
    ]
    return pd.concat(found).reindex(series.index) if found else pd.Series([], dtype=object)


def _mean(series: Column, start: Column, end: Column) -> Column:
    total = F.aggregate(F.slice(series, start + 1, end - start), F.lit(0).cast("long"), lambda total, paid: total + paid)
    return dollars(total) / (end - start)


def provider_payment_shifts(spending: DataFrame, first_year: int = 2018, last_year: int = 2024) -> DataFrame:
    """(provider, shift_month, mean_before, mean_after): lasting changes of a provider's monthly payments.

    Payments are summed by provider and month first, so each provider is one
    short series from its first to its last month, with 0 for months without
    payments. Single odd months are no shift: a new level lasts at least six
    months and has to explain more than the usual ups and downs.
    """
    rows = parse_period(spending).where(valid_calendar_month() & F.col("year").between(first_year, last_year))
    paid = F.coalesce(F.sum(money_units("total_paid")), F.lit(0)).alias("paid")
    months = rows.groupBy("billing_provider_npi_num", month_ordinal().alias("at")).agg(paid)
    held = months.groupBy("billing_provider_npi_num").agg(
        F.map_from_entries(F.collect_list(F.struct("at", "paid"))).alias("held"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    every = F.transform(F.sequence("first", "last"), lambda at: F.coalesce(F.try_element_at("held", at), F.lit(0).cast("long")))
    series = held.select("billing_provider_npi_num", "first", every.alias("series")).withColumn("cuts", _cuts("series"))
    edges = F.concat(F.array(F.lit(0)), "cuts", F.array(F.size("series")))
    shifts = series.withColumn("edges", edges).select("*", F.posexplode("cuts").alias("nth", "cut"))
    before, after = F.get("edges", F.col("nth")), F.get("edges", F.col("nth") + 2)
    return shifts.select(
        "billing_provider_npi_num",
        month_label(F.col("first") + F.col("cut")).alias("shift_month"),
        _mean(F.col("series"), before, F.col("cut")).alias("mean_before"),
        _mean(F.col("series"), F.col("cut"), after).alias("mean_after"),
    )
