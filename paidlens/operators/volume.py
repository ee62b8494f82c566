"""Volume reports over claim months, years and load days.

Every report first aggregates the fact table with partial (map-side)
aggregation, so a hot provider or month never concentrates raw rows in one
task. Statistics across months or days run on those aggregates, whose size
is bounded by the number of distinct periods, not by the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paidlens.functions.periods import (
    month_ordinal,
    month_start_epoch_days,
    utc_day_start,
    valid_calendar_month,
)
from paidlens.functions.money import money_avg, money_avg_sql, money_sum, money_sum_sql
from paidlens.operators.features import MONTH_SQL, YEAR_SQL, parse_period

PERIOD = ["year", "month"]


def _with_period(df: DataFrame) -> DataFrame:
    return df if "year" in df.columns and "month" in df.columns else parse_period(df)


def _whole_table_window(*order: str) -> Window:
    # The input is a per-period aggregate (bounded by the number of distinct
    # months or days), so one ordered partition is cheap.
    w = Window.partitionBy()
    if order:
        w = w.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return w


# ---------------------------------------------------------------- monthly counts


def monthly_record_counts(spending: DataFrame) -> DataFrame:
    """Rows per claim (year, month), the unparseable NULL pair as its own row."""
    return _with_period(spending).groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("num_records"))


MONTHLY_RECORD_COUNTS_SQL = f"""
SELECT {YEAR_SQL} AS year, {MONTH_SQL} AS month, count(*) AS num_records
FROM provider_spending GROUP BY 1, 2
"""


def monthly_throughput(spending: DataFrame, provider: str = "billing_provider_npi_num",
                       paid: str = "total_paid") -> DataFrame:
    """Rows, exact distinct billing providers and mean unclamped payment per claim month."""
    return _with_period(spending).groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("num_records"),
        F.count_distinct(F.col(provider)).alias("unique_providers"),
        money_avg(paid).alias("avg_paid"),
    )


MONTHLY_THROUGHPUT_SQL = f"""
SELECT {YEAR_SQL} AS year, {MONTH_SQL} AS month, count(*) AS num_records,
       count(DISTINCT billing_provider_npi_num) AS unique_providers, {money_avg_sql("total_paid")} AS avg_paid
FROM provider_spending GROUP BY 1, 2
"""


def approx_monthly_unique_providers(spending: DataFrame, rsd: float = 0.01,
                                    provider: str = "billing_provider_npi_num") -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct providers per claim month.

    Memory per group is fixed by ``rsd`` (relative standard deviation), not by
    the number of providers, so the estimate stays cheap at any scale.
    """
    return _with_period(spending).groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("num_records"),
        F.approx_count_distinct(F.col(provider), rsd).alias("approx_unique_providers"),
    )


def annual_volume(spending: DataFrame, paid: str = "total_paid") -> DataFrame:
    """Rows, net payment total and mean payment per claim year."""
    return _with_period(spending).groupBy("year").agg(
        F.count(F.lit(1)).alias("num_records"),
        money_sum(paid).alias("total_paid"),
        money_avg(paid).alias("avg_paid"),
    )


ANNUAL_VOLUME_SQL = f"""
SELECT {YEAR_SQL} AS year, count(*) AS num_records, {money_sum_sql("total_paid")} AS total_paid,
       {money_avg_sql("total_paid")} AS avg_paid
FROM provider_spending GROUP BY 1
"""


# ---------------------------------------------------------------- anomalies


def volume_stats(monthly: DataFrame, count_col: str = "num_records") -> DataFrame:
    """Mean and sample standard deviation of a per-period count column (one row)."""
    return monthly.agg(
        F.avg(count_col).cast("double").alias("mean_records"),
        F.stddev_samp(count_col).alias("stddev_records"),
    )


VOLUME_STATS_SQL = f"""
SELECT avg(num_records)::DOUBLE AS mean_records, stddev_samp(num_records) AS stddev_records
FROM ({MONTHLY_THROUGHPUT_SQL})
"""


def flag_high_volume(periods: DataFrame, k: float = 2.0, count_col: str = "num_records") -> DataFrame:
    """Add ``is_anomaly`` = 1 where the count exceeds mean + k sample deviations.

    Strictly greater, high side only; the tested period counts towards the
    statistics. A NULL deviation (a single period) flags nothing.
    """
    w = _whole_table_window()
    mean = F.avg(count_col).over(w)
    sd = F.stddev_samp(count_col).over(w)
    flag = F.when(sd.isNotNull() & (F.col(count_col) > mean + F.lit(k) * sd), 1).otherwise(0)
    return periods.withColumn("is_anomaly", flag.cast("int"))


def volume_anomalies(spending: DataFrame, k: float = 2.0) -> DataFrame:
    """Monthly throughput with a high-volume flag per claim month."""
    return flag_high_volume(monthly_throughput(spending), k)


VOLUME_ANOMALIES_SQL = f"""
WITH m AS ({MONTHLY_THROUGHPUT_SQL}),
s AS (SELECT avg(num_records) AS mu, stddev_samp(num_records) AS sd FROM m)
SELECT m.*, CASE WHEN s.sd IS NOT NULL AND m.num_records > s.mu + 2 * s.sd THEN 1 ELSE 0 END AS is_anomaly
FROM m, s
"""


def cumulative_records(monthly: DataFrame, count_col: str = "num_records") -> DataFrame:
    """Running total of rows in (year, month) order, NULLs first, never resetting."""
    w = _whole_table_window(*PERIOD).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative_records", F.sum(count_col).over(w))


CUMULATIVE_RECORDS_SQL = f"""
SELECT *, sum(num_records) OVER (ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumulative_records
FROM ({MONTHLY_THROUGHPUT_SQL})
"""


def provider_volume_anomalies(spending: DataFrame, k: float = 2.0,
                              provider: str = "billing_provider_npi_num") -> DataFrame:
    """Claim months whose row count exceeds that provider's mean + k sample deviations.

    Rows are first reduced to one count per provider and month, so the
    per-provider window sees at most one row per month even for a provider
    that bills a third of the table.
    """
    df = _with_period(spending).where(valid_calendar_month())
    counts = df.groupBy(provider, *PERIOD).agg(F.count(F.lit(1)).alias("num_records"))
    w = Window.partitionBy(provider)
    stats = counts.withColumns(
        {
            "mean_records": F.avg("num_records").over(w).cast("double"),
            "stddev_records": F.stddev_samp("num_records").over(w),
        }
    )
    flagged = F.col("stddev_records").isNotNull() & (
        F.col("num_records") > F.col("mean_records") + F.lit(k) * F.col("stddev_records")
    )
    return stats.where(flagged).select(provider, "year", "month", "num_records", "mean_records", "stddev_records")


PROVIDER_VOLUME_ANOMALIES_SQL = f"""
WITH c AS (
  SELECT billing_provider_npi_num, {YEAR_SQL} AS year, {MONTH_SQL} AS month, count(*) AS num_records
  FROM provider_spending
  WHERE {YEAR_SQL} IS NOT NULL AND {MONTH_SQL} BETWEEN 1 AND 12
  GROUP BY 1, 2, 3),
s AS (SELECT *, avg(num_records) OVER (PARTITION BY billing_provider_npi_num)::DOUBLE AS mean_records,
             stddev_samp(num_records) OVER (PARTITION BY billing_provider_npi_num) AS stddev_records FROM c)
SELECT * FROM s WHERE stddev_records IS NOT NULL AND num_records > mean_records + 2 * stddev_records
"""


# ---------------------------------------------------------------- load days


def daily_load_volume(spending: DataFrame, loaded_at: str = "loaded_at", paid: str = "total_paid",
                      provider: str = "billing_provider_npi_num") -> DataFrame:
    """Rows, dollars and exact distinct providers per UTC day of load time."""
    return spending.groupBy(utc_day_start(loaded_at).alias("day_start")).agg(
        F.count(F.lit(1)).alias("num_records"),
        money_sum(paid).alias("total_paid"),
        F.count_distinct(F.col(provider)).alias("unique_providers"),
    )


DAILY_LOAD_VOLUME_SQL = f"""
SELECT make_timestamp((epoch_us(loaded_at) // 86400000000) * 86400000000) AS day_start,
       count(*) AS num_records, {money_sum_sql("total_paid")} AS total_paid,
       count(DISTINCT billing_provider_npi_num) AS unique_providers
FROM provider_spending GROUP BY 1
"""


def load_volume_anomalies(spending: DataFrame, k: float = 2.0) -> DataFrame:
    """Load days whose row count exceeds mean + k sample deviations over all load days."""
    days = spending.groupBy(utc_day_start("loaded_at").alias("day_start")).agg(
        F.count(F.lit(1)).alias("num_records")
    )
    return flag_high_volume(days, k)


LOAD_VOLUME_ANOMALIES_SQL = """
WITH d AS (SELECT make_timestamp((epoch_us(loaded_at) // 86400000000) * 86400000000) AS day_start,
                  count(*) AS num_records FROM provider_spending GROUP BY 1),
s AS (SELECT avg(num_records) AS mu, stddev_samp(num_records) AS sd FROM d)
SELECT d.day_start, d.num_records,
       CASE WHEN s.sd IS NOT NULL AND d.num_records > s.mu + 2 * s.sd THEN 1 ELSE 0 END AS is_anomaly
FROM d, s
"""


def late_arrival_profile(spending: DataFrame, late_days: float = 90.0) -> DataFrame:
    """Rows per claim month, how many arrived over ``late_days`` after month end, and the longest delay."""
    df = _with_period(spending).where(valid_calendar_month())
    close_micros = month_start_epoch_days("year", "month", months_ahead=1).cast("long") * F.lit(86_400_000_000)
    lag = (F.unix_micros("loaded_at") - close_micros) / F.lit(86_400_000_000.0)
    return (
        df.withColumn("lag_days", lag)
        .groupBy(*PERIOD)
        .agg(
            F.count(F.lit(1)).alias("num_records"),
            F.count(F.when(F.col("lag_days") > late_days, 1)).alias("late_records"),
            F.max("lag_days").alias("max_lag_days"),
        )
    )


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH p AS (SELECT {YEAR_SQL} AS year, {MONTH_SQL} AS month, loaded_at FROM provider_spending),
l AS (SELECT year, month,
             (epoch_us(loaded_at) - epoch_us(CAST(make_date(year, month, 1) + INTERVAL 1 MONTH AS TIMESTAMP)))
             / 86400000000.0 AS lag_days
      FROM p WHERE year IS NOT NULL AND month BETWEEN 1 AND 12)
SELECT year, month, count(*) AS num_records, count(*) FILTER (WHERE lag_days > 90) AS late_records,
       max(lag_days) AS max_lag_days
FROM l GROUP BY 1, 2
"""


def monthly_paid_change(spending: DataFrame, paid: str = "total_paid") -> DataFrame:
    """Net payments per claim month with the change from the calendar month before.

    The previous month is found by joining on ``month ordinal - 1`` over the
    per-month aggregate, so a missing month gives NULL instead of comparing
    with an older one.
    """
    df = _with_period(spending).where(valid_calendar_month())
    monthly = df.groupBy(*PERIOD).agg(money_sum(paid).alias("total_paid")).withColumn(
        "ord", month_ordinal("year", "month")
    )
    prev = monthly.select((F.col("ord") + 1).alias("ord"), F.col("total_paid").alias("prev_total_paid"))
    joined = monthly.join(prev, "ord", "left")
    change = F.when(
        F.col("prev_total_paid").isNotNull() & (F.col("prev_total_paid") != 0) & F.col("total_paid").isNotNull(),
        (F.col("total_paid") - F.col("prev_total_paid")) / F.abs("prev_total_paid") * 100.0,
    )
    return joined.select("year", "month", "total_paid", "prev_total_paid", change.alias("change_pct"))


MONTHLY_PAID_CHANGE_SQL = f"""
WITH m AS (SELECT {YEAR_SQL} AS year, {MONTH_SQL} AS month, {money_sum_sql("total_paid")} AS total_paid
           FROM provider_spending
           WHERE {YEAR_SQL} IS NOT NULL AND {MONTH_SQL} BETWEEN 1 AND 12 GROUP BY 1, 2),
o AS (SELECT *, year * 12 + month - 1 AS ord FROM m)
SELECT a.year, a.month, a.total_paid, b.total_paid AS prev_total_paid,
       CASE WHEN b.total_paid IS NOT NULL AND b.total_paid <> 0 AND a.total_paid IS NOT NULL
            THEN (a.total_paid - b.total_paid) / abs(b.total_paid) * 100 END AS change_pct
FROM o a LEFT JOIN o b ON b.ord = a.ord - 1
"""


MONTHLY_VOLUME_REPORTS_SQL = f"""
WITH m AS ({MONTHLY_THROUGHPUT_SQL}),
s AS (SELECT avg(num_records) AS mu, stddev_samp(num_records) AS sd FROM m)
SELECT m.*, CASE WHEN s.sd IS NOT NULL AND m.num_records > s.mu + 2 * s.sd THEN 1 ELSE 0 END AS is_anomaly,
       sum(num_records) OVER (ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumulative_records
FROM m, s
"""
