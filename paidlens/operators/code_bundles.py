"""Sets of procedure codes that providers regularly bill in the same month."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidlens.functions.periods import clean_code, valid_calendar_month
from paidlens.operators.features import parse_period
from paidlens.sources.storage import stored

LEAST_SHARE = 1000  # one provider month in so many


def codes_billed_in_bundles(spending: DataFrame, one_in: int = LEAST_SHARE) -> DataFrame:
    """(codes, months_together, lift): sets of three or more codes billed together in one of ``one_in`` provider months.

    A frequent-pattern tree holds the months of each group of codes once,
    however many providers bill them. Lift compares the months with all codes
    to what independent billing would give. A provider month holds each code
    once, so its size is bounded by the number of codes.
    """
    rows = parse_period(spending).where(valid_calendar_month())
    rows = rows.select("billing_provider_npi_num", "year", "month", clean_code().alias("code")).where("code IS NOT NULL")
    billed = rows.groupBy("billing_provider_npi_num", "year", "month").agg(F.collect_set("code").alias("items"))
    billed = stored(billed.select("items"), "provider_months")
    months = billed.count()
    # A little below the limit, since the tree rounds it up; the exact limit follows.
    tree = FPGrowth(itemsCol="items", minSupport=(1 - 1e-9) / one_in).fit(billed)
    sets = stored(tree.freqItemsets.where(F.col("freq") * one_in >= months), "code_sets")
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("code"), (F.col("freq") / months).alias("share"))
    bundles = sets.where(F.size("items") >= 3).select(F.array_sort("items").alias("codes"), F.col("freq").alias("months_together"))
    shares = bundles.select("*", F.explode("codes").alias("code")).join(single, "code").groupBy("codes", "months_together")
    chance = F.aggregate(F.array_sort(F.collect_list("share")), F.lit(1.0), lambda product, share: product * share)
    return shares.agg((F.col("months_together") / months / chance).alias("lift"))
