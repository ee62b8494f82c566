"""Payment distributions: exact and approximate quantiles, unit-cost statistics."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paidlens.functions.money import UNITS_PER_DOLLAR, cents_sql, dollars, money_mean, money_units
from paidlens.functions.periods import claim_year, clean_code
from paidlens.operators.features import YEAR_SQL
from paidlens.sources.storage import cut_lineage

QUANTILES = (("p50", "0.5"), ("p90", "0.9"), ("p99", "0.99"))


def running_total_in_order(df: DataFrame, group: str | Sequence[str], order: Sequence[str | F.Column], value: str,
                           partitions: int | None = None, out: str = "cum") -> DataFrame:
    """Add ``out`` = running sum of ``value`` within ``group`` in ``order`` (inclusive), in parallel.

    A plain ordered window would run each group in one task. Instead the rows
    are range-partitioned by (group, order) and checkpointed, so each slice
    holds a contiguous piece of the ordering; the totals of each
    (slice, group) give every slice's offset through a running sum over that
    small table (at most partitions x groups rows), and inside each slice the
    offset plus the local running sum is the global one. ``order`` must make
    rows unique within a group for a well-defined result.
    """
    spark = df.sparkSession
    groups = [group] if isinstance(group, str) else list(group)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    slices = cut_lineage(df.repartitionByRange(n_parts, *[F.col(g) for g in groups], *order_cols)
                         .withColumn("_slice", F.spark_partition_id()))
    totals = slices.groupBy("_slice", *groups).agg(F.sum(value).alias("_t"))
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_slice", *groups, F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_offset"))
    # One row per (slice, group) that has rows in the slice: a group spans consecutive slices,
    # so this holds at most partitions + groups rows; it is joined by key, not broadcast.
    joined = slices.join(offsets, ["_slice", *groups])
    running = Window.partitionBy("_slice", *groups).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return joined.withColumn(out, F.col("_offset") + F.sum(value).over(running)).drop("_slice", "_offset")


def paid_quantiles_by_year(spending: DataFrame, quantiles: Sequence[tuple[str, str]] = QUANTILES,
                           partitions: int | None = None) -> DataFrame:
    """Exact lower quantiles of row payments per claim year, without interpolation.

    The ``p`` quantile is the smallest value v with at least ``p * n`` values
    <= v; ranks are compared as exact decimals. Rows collapse to one row per
    distinct (year, value) with its count, and the running count comes from
    :func:`running_total_in_order`, so no year is ranked in a single task.
    """
    vals = spending.select(claim_year().alias("year"), F.col("total_paid").alias("v")).where(
        F.col("year").isNotNull() & F.col("v").isNotNull()
    )
    counts = vals.groupBy("year", "v").agg(F.count(F.lit(1)).alias("c"))
    ranked = running_total_in_order(counts, "year", ["v"], "c", partitions)
    # One row per year (a four-digit number), so the broadcast stays small.
    sizes = ranked.groupBy("year").agg(F.sum("c").alias("n"))
    ranked = ranked.join(F.broadcast(sizes), "year")
    aggs = [F.max("n").alias("n")]
    for name, p in quantiles:
        target = F.ceil(F.lit(Decimal(p)) * F.col("n"))
        aggs.append(F.min(F.when(F.col("cum") >= target, F.col("v"))).alias(name))
    return ranked.groupBy("year").agg(*aggs)


PAID_QUANTILES_BY_YEAR_SQL = f"""
WITH v AS (SELECT {YEAR_SQL} AS year, total_paid AS v FROM provider_spending
           WHERE {YEAR_SQL} IS NOT NULL AND total_paid IS NOT NULL),
c AS (SELECT year, v, count(*) AS c FROM v GROUP BY 1, 2),
r AS (SELECT *, sum(c) OVER (PARTITION BY year ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(c) OVER (PARTITION BY year) AS n FROM c)
SELECT year, any_value(n)::BIGINT AS n,
       min(v) FILTER (WHERE cum >= ceil(0.5 * n)) AS p50,
       min(v) FILTER (WHERE cum >= ceil(0.9 * n)) AS p90,
       min(v) FILTER (WHERE cum >= ceil(0.99 * n)) AS p99
FROM r GROUP BY year
"""


def approx_paid_quantiles_by_year(spending: DataFrame, accuracy: int = 10_000,
                                  quantiles: Sequence[tuple[str, str]] = QUANTILES) -> DataFrame:
    """Approximate payment quantiles per claim year in one bounded-memory pass.

    Uses Spark's mergeable quantile sketch; the rank error is at most
    ``n / accuracy`` and memory per year does not grow with the row count.
    """
    vals = spending.select(claim_year().alias("year"), F.col("total_paid").alias("v")).where(
        F.col("year").isNotNull() & F.col("v").isNotNull()
    )
    probs = [float(p) for _, p in quantiles]
    agg = vals.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", probs, accuracy).alias("q")
    )
    return agg.select("year", "n", *[F.col("q")[i].alias(name) for i, (name, _) in enumerate(quantiles)])


def code_unit_cost_stats(spending: DataFrame) -> DataFrame:
    """Distribution of payment per claim for each cleaned procedure code."""
    rows = spending.select(
        clean_code("hcpcs_code").alias("hcpcs_code"),
        (F.col("total_paid") / F.col("total_claims")).alias("ratio"),
        "total_claims",
        "total_paid",
    ).where(F.col("hcpcs_code").isNotNull() & (F.col("total_claims") > 0) & F.col("total_paid").isNotNull())
    return rows.groupBy("hcpcs_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("ratio").alias("mean_ratio"),
        F.stddev_samp("ratio").alias("stddev_ratio"),
        F.min("ratio").alias("min_ratio"),
        F.max("ratio").alias("max_ratio"),
    )


CODE_UNIT_COST_STATS_SQL = """
WITH r AS (SELECT nullif(upper(trim(hcpcs_code)), '') AS hcpcs_code, total_paid / total_claims AS ratio
           FROM provider_spending WHERE total_claims > 0 AND total_paid IS NOT NULL)
SELECT hcpcs_code, count(*) AS n, avg(ratio) AS mean_ratio, stddev_samp(ratio) AS stddev_ratio,
       min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM r WHERE hcpcs_code IS NOT NULL GROUP BY 1
"""


def provider_code_peer_outliers(spending: DataFrame, k: float = 3.5, min_peers: int = 5,
                                accuracy: int = 10_000) -> DataFrame:
    """Providers whose payment per claim for a code and year sits far above their peers'.

    Per (cleaned code, claim year, provider): claims and payments over rows
    with claims > 0 and a payment, giving the provider's payment per claim.
    Per (code, year) with at least ``min_peers`` providers: the peer median
    and the median absolute deviation from it (quantile sketches, bounded
    memory per group). A provider is flagged when its robust z-score
    (value - median) / (1.4826 MAD) exceeds ``k``; a zero MAD flags nobody.
    """
    rows = spending.select(
        clean_code("hcpcs_code").alias("hcpcs_code"), claim_year().alias("year"), "billing_provider_npi_num",
        "total_claims", "total_paid",
    ).where(F.col("hcpcs_code").isNotNull() & F.col("year").isNotNull() & (F.col("total_claims") > 0)
            & F.col("total_paid").isNotNull())
    group = ["hcpcs_code", "year"]
    per_provider = rows.groupBy(*group, "billing_provider_npi_num").agg(
        F.sum("total_claims").alias("claims"), dollars(F.sum(money_units("total_paid"))).alias("paid")
    ).withColumn("paid_per_claim", F.col("paid") / F.col("claims"))
    medians = per_provider.groupBy(*group).agg(
        F.count(F.lit(1)).alias("peers"), F.percentile_approx("paid_per_claim", 0.5, accuracy).alias("peer_median")
    ).where(F.col("peers") >= min_peers)
    with_median = per_provider.join(medians, group)
    mads = with_median.groupBy(*group).agg(
        F.percentile_approx(F.abs(F.col("paid_per_claim") - F.col("peer_median")), 0.5, accuracy).alias("peer_mad")
    )
    scored = with_median.join(mads, group).where(F.col("peer_mad") > 0).withColumn(
        "robust_z", (F.col("paid_per_claim") - F.col("peer_median")) / (F.lit(1.4826) * F.col("peer_mad"))
    )
    return scored.where(F.col("robust_z") > k).select(
        "hcpcs_code", "year", "billing_provider_npi_num", "claims", "paid", "paid_per_claim", "peers",
        "peer_median", "peer_mad", "robust_z",
    )


def code_seasonality_index(spending: DataFrame) -> DataFrame:
    """Per cleaned procedure code and calendar month: mean payment relative to the code's overall mean.

    Uses rows with a valid claim month (1-12) and a non-NULL payment, all
    years pooled. ``seasonality_index`` = month mean / overall mean, NULL when
    the overall mean is 0. The per-code window sees at most twelve rows.
    """
    rows = spending.select(
        clean_code("hcpcs_code").alias("hcpcs_code"), claim_year().alias("year"),
        F.substring("claim_from_month", 6, 2).try_cast("int").alias("month"), "total_paid",
    ).where(F.col("hcpcs_code").isNotNull() & F.col("year").isNotNull() & F.col("month").between(1, 12)
            & F.col("total_paid").isNotNull())
    monthly = rows.groupBy("hcpcs_code", "month").agg(
        F.count(F.lit(1)).alias("num_records"), F.sum(money_units("total_paid")).alias("paid_units")
    )
    w = Window.partitionBy("hcpcs_code")
    code_avg = money_mean(F.sum("paid_units").over(w), F.sum("num_records").over(w))
    out = monthly.withColumns({"avg_paid": money_mean("paid_units", "num_records"), "code_avg_paid": code_avg})
    index = F.when(F.col("code_avg_paid") != 0, F.col("avg_paid") / F.col("code_avg_paid"))
    return out.select("hcpcs_code", "month", "num_records", "avg_paid", "code_avg_paid",
                      index.alias("seasonality_index"))


CODE_SEASONALITY_INDEX_SQL = f"""
WITH r AS (SELECT nullif(upper(trim(hcpcs_code)), '') AS hcpcs_code,
                  TRY_CAST(substring(claim_from_month, 1, 4) AS INTEGER) AS year,
                  TRY_CAST(substring(claim_from_month, 6, 2) AS INTEGER) AS month, total_paid
           FROM provider_spending),
m AS (SELECT hcpcs_code, month, count(*) AS num_records, sum({cents_sql("total_paid")}) AS paid FROM r
      WHERE hcpcs_code IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12 AND total_paid IS NOT NULL
      GROUP BY 1, 2),
c AS (SELECT *, CAST(paid AS DOUBLE) / num_records / 100 AS avg_paid,
             CAST(sum(paid) OVER (PARTITION BY hcpcs_code) AS DOUBLE) / sum(num_records) OVER (PARTITION BY hcpcs_code)
               / 100 AS code_avg_paid
      FROM m)
SELECT hcpcs_code, month, num_records, avg_paid, code_avg_paid,
       CASE WHEN code_avg_paid <> 0 THEN avg_paid / code_avg_paid END AS seasonality_index
FROM c
"""


def provider_share_concentration(spending: DataFrame, top_share: str = "0.01",
                                 partitions: int | None = None) -> DataFrame:
    """Per claim year: how concentrated net payments are among billing providers.

    Providers with positive net payments in the year count. ``top_providers``
    = ceil(top_share x providers); ``top_paid_share`` = their share of the
    year's positive payments, taking providers by descending payment (ties by
    number); ``hhi`` = sum of squared shares. Ranks come from a parallel
    running count, never from one task per year.
    """
    per = (
        spending.withColumn("year", claim_year())
        .where(F.col("year").isNotNull())
        .groupBy("year", "billing_provider_npi_num")
        .agg(dollars(F.sum(money_units("total_paid"))).alias("paid"))
        .where(F.col("paid") > 0)
        .withColumn("one", F.lit(1))
    )
    ranked = running_total_in_order(per, "year", [F.col("paid").desc(), F.col("billing_provider_npi_num")], "one",
                                    partitions, out="rank")
    sizes = ranked.groupBy("year").agg(F.count(F.lit(1)).alias("providers"),
                                       dollars(F.sum(money_units("paid"))).alias("total_paid"))
    top_n = F.ceil(F.lit(Decimal(top_share)) * F.col("providers"))
    # One row per year, so the broadcast stays small.
    joined = ranked.join(F.broadcast(sizes), "year")
    out = joined.groupBy("year").agg(
        F.max("providers").alias("providers"),
        F.max("total_paid").alias("total_paid"),
        F.max(top_n).cast("long").alias("top_providers"),
        (dollars(F.sum(F.when(F.col("rank") <= top_n, money_units("paid")))) / F.max("total_paid")).alias("top_paid_share"),
        # Shares squared from exact whole numbers: the sum does not depend on addition order.
        (F.sum(money_units("paid").cast("decimal(38,0)") * money_units("paid").cast("decimal(38,0)")).cast("double")
         / F.pow(F.max("total_paid") * UNITS_PER_DOLLAR, 2)).alias("hhi"),
    )
    return out


PROVIDER_SHARE_CONCENTRATION_SQL = f"""
WITH a AS (SELECT TRY_CAST(substring(claim_from_month, 1, 4) AS INTEGER) AS year, billing_provider_npi_num,
                  CAST(sum({cents_sql("total_paid")}) AS DOUBLE) / 100 AS paid
           FROM provider_spending WHERE TRY_CAST(substring(claim_from_month, 1, 4) AS INTEGER) IS NOT NULL
           GROUP BY 1, 2),
p AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY paid DESC, billing_provider_npi_num) AS rank,
             count(*) OVER (PARTITION BY year) AS providers,
             CAST(sum({cents_sql("paid")}) OVER (PARTITION BY year) AS DOUBLE) / 100 AS total_paid
      FROM a WHERE paid > 0)
SELECT year, max(providers) AS providers, max(total_paid) AS total_paid,
       max(ceil(0.01 * providers))::BIGINT AS top_providers,
       CAST(sum({cents_sql("paid")}) FILTER (WHERE rank <= ceil(0.01 * providers)) AS DOUBLE) / 100
         / max(total_paid) AS top_paid_share,
       CAST(sum(CAST({cents_sql("paid")} AS HUGEINT) * CAST({cents_sql("paid")} AS HUGEINT)) AS DOUBLE)
         / ((max(total_paid) * 100) ^ 2) AS hhi
FROM p GROUP BY year
"""


def code_price_drift(spending: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per cleaned procedure code and claim year: the exact median payment per claim and its yearly change.

    Rows with claims > 0 and a payment count, one ratio per row (repeats
    count again). The median is the smallest ratio with at least half of the
    year's ratios at or below it. ``prev_median`` is the code's median of the
    calendar year before (NULL when that year has none); ``change_pct`` the
    signed change against it (NULL when missing or 0). Ranks come from the
    parallel running count, so a code billed on a large share of rows is not
    ranked in one task.
    """
    rows = spending.select(
        clean_code("hcpcs_code").alias("hcpcs_code"), claim_year().alias("year"),
        (F.col("total_paid") / F.col("total_claims")).alias("v"),
    ).where(F.col("hcpcs_code").isNotNull() & F.col("year").isNotNull() & (F.col("total_claims") > 0)
            & F.col("v").isNotNull())
    group = ["hcpcs_code", "year"]
    counts = rows.groupBy(*group, "v").agg(F.count(F.lit(1)).alias("c"))
    ranked = running_total_in_order(counts, group, ["v"], "c", partitions)
    sizes = ranked.groupBy(*group).agg(F.sum("c").alias("n"))
    ranked = ranked.join(sizes, group)
    medians = ranked.groupBy(*group).agg(
        F.max("n").alias("n"),
        F.min(F.when(F.col("cum") >= F.ceil(F.col("n") / 2), F.col("v"))).alias("median_paid_per_claim"),
    )
    # At most one row per code and year, so the per-code window stays small.
    w = Window.partitionBy("hcpcs_code").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("median_paid_per_claim").over(w))
    out = medians.withColumn("prev_median", prev)
    change = F.when(F.col("prev_median").isNotNull() & (F.col("prev_median") != 0),
                    (F.col("median_paid_per_claim") - F.col("prev_median")) / F.abs("prev_median") * 100.0)
    return out.select("hcpcs_code", "year", "n", "median_paid_per_claim", "prev_median", change.alias("change_pct"))


CODE_PRICE_DRIFT_SQL = """
WITH r AS (SELECT nullif(upper(trim(hcpcs_code)), '') AS code, TRY_CAST(substring(claim_from_month, 1, 4) AS INTEGER) AS year,
                  total_paid / total_claims AS v
           FROM provider_spending WHERE total_claims > 0 AND total_paid IS NOT NULL),
c AS (SELECT code, year, v, count(*) AS c FROM r WHERE code IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT *, sum(c) OVER (PARTITION BY code, year ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(c) OVER (PARTITION BY code, year) AS n FROM c),
m AS (SELECT code, year, max(n)::BIGINT AS n, min(v) FILTER (WHERE cum >= ceil(n / 2)) AS med FROM k GROUP BY 1, 2)
SELECT a.code AS hcpcs_code, a.year, a.n, a.med AS median_paid_per_claim, b.med AS prev_median,
       CASE WHEN b.med IS NOT NULL AND b.med <> 0 THEN (a.med - b.med) / abs(b.med) * 100 END AS change_pct
FROM m a LEFT JOIN m b ON a.code = b.code AND b.year = a.year - 1
"""
