"""From the raw feed and its corrections to the published table, with an account of every row and dollar on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidlens.functions.money import dollars, money_sum_sql, money_units
from paidlens.operators.features import YEAR_SQL, parse_period
from paidlens.operators.quality import (
    APPLY_SPENDING_CORRECTIONS_SQL,
    LATEST_ROW_PER_KEY_SQL,
    VALIDATE_AND_QUARANTINE_SQL,
    apply_corrections,
    latest_row_per_key,
    validate_spending,
)
from paidlens.sources.reports import write_csv_report
from paidlens.sources.spending import SPENDING_COLUMNS
from paidlens.sources.storage import cut_lineage

STEPS = ("received", "quarantined", "repeated", "replaced", "corrected", "published")


def publish_spending(spending: DataFrame, corrections: DataFrame, out_dir: str) -> DataFrame:
    """Write the published table, the quarantine and the reconciliation report; returns the report.

    Below ``out_dir``: ``quarantined`` holds rows that cannot be used, with
    the reason; ``kept`` the latest version of every key; ``published`` the
    kept rows after corrections; ``reconciliation.csv`` the report. Per claim
    year, what was received plus all changes equals what is published, in rows
    and in dollars. Running again on the same inputs gives the same tables.
    """
    spark = spending.sparkSession
    checked = validate_spending(spending)
    quarantined, valid = checked.where(~F.col("valid")), checked.where("valid")
    quarantined.select(*SPENDING_COLUMNS, "reason").write.mode("overwrite").parquet(f"{out_dir}/quarantined")
    latest_row_per_key(valid).write.mode("overwrite").parquet(f"{out_dir}/kept")
    kept = spark.read.parquet(f"{out_dir}/kept")
    apply_corrections(kept, corrections).write.mode("overwrite").parquet(f"{out_dir}/published")
    published = spark.read.parquet(f"{out_dir}/published")

    def sums(rows: DataFrame, level: str) -> DataFrame:
        paid = F.coalesce(F.sum(money_units("total_paid")), F.lit(0))
        return rows.groupBy("year").agg(F.count("*").alias("n"), paid.alias("units")).select(F.lit(level).alias("level"), "*")

    different = valid.groupBy(*SPENDING_COLUMNS, "year").count()
    levels = sums(checked, "received").union(sums(valid, "valid")).union(sums(different, "different"))
    levels = levels.union(sums(kept, "kept")).union(sums(published, "published"))
    corrected_years = parse_period(corrections).select(F.lit("none").alias("level"), "year", F.lit(0).alias("n"), F.lit(0).alias("units"))
    levels = cut_lineage(levels.union(corrected_years.distinct()))

    def total(column: str, level: str):
        return F.coalesce(F.sum(F.when(F.col("level") == level, F.col(column))), F.lit(0))

    def steps(column: str) -> list:
        received, valid, different, kept, published = (total(column, x) for x in ("received", "valid", "different", "kept", "published"))
        return [received, valid - received, different - valid, kept - different, published - kept, published]

    rows = [F.struct(F.lit(s).alias("step"), n.alias("n"), c.alias("units")) for s, n, c in zip(STEPS, steps("n"), steps("units"))]
    report = levels.groupBy("year").agg(F.array(*rows).alias("rows")).select("year", F.inline("rows"))
    report = cut_lineage(report.select("year", "step", F.col("n").alias("num_records"), dollars("units").alias("total_paid")))
    write_csv_report(report, f"{out_dir}/reconciliation.csv", ["year", "step"])
    return report


# The same account for DuckDB. Tables named ``main.`` are the raw ones; inside,
# the feed is what is left of it after the quarantine.
PUBLISHED_SPENDING_SQL = f"""
WITH checked AS (SELECT *, {YEAR_SQL} AS year FROM ({VALIDATE_AND_QUARANTINE_SQL.replace("FROM provider_spending", "FROM main.provider_spending")})),
provider_spending AS (SELECT * EXCLUDE (valid, reason, year) FROM checked WHERE valid),
different AS (SELECT DISTINCT * FROM provider_spending),
kept AS ({LATEST_ROW_PER_KEY_SQL}), published AS ({APPLY_SPENDING_CORRECTIONS_SQL}),
levels AS (
  SELECT 'received' AS level, year, total_paid FROM checked
  UNION ALL SELECT 'valid', year, total_paid FROM checked WHERE valid
  UNION ALL SELECT 'different', {YEAR_SQL}, total_paid FROM different
  UNION ALL SELECT 'kept', year, total_paid FROM kept UNION ALL SELECT 'published', year, total_paid FROM published),
years AS (SELECT year FROM checked UNION SELECT {YEAR_SQL} FROM spending_corrections),
steps(step, plus, minus) AS (VALUES ('received', 'received', ''), ('quarantined', 'valid', 'received'),
  ('repeated', 'different', 'valid'), ('replaced', 'kept', 'different'), ('corrected', 'published', 'kept'), ('published', 'published', ''))
SELECT y.year, step, count(*) FILTER (WHERE level = plus) - count(*) FILTER (WHERE level = minus) AS num_records,
       coalesce({money_sum_sql("total_paid", "level = plus")}, 0) - coalesce({money_sum_sql("total_paid", "level = minus")}, 0) AS total_paid
FROM years y CROSS JOIN steps LEFT JOIN levels l ON l.year IS NOT DISTINCT FROM y.year
GROUP BY y.year, step
"""
