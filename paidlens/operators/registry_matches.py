"""Providers that seem to stand in the registry under two numbers.

Names are compared by their three-character sequences. Two sets can only be
similar enough if they share one of their few rarest sequences, so only names
that do are compared in full, and no match is lost. Where in both names the sequence
stands, by rarity, rules out most pairs before that. Equal names are compared
once, however many providers bear them.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paidlens.sources.storage import stored

LEAST_SIMILARITY = 0.7


def plain_name(name: str | None) -> str:
    """A name in lower case, without accents, with single spaces."""
    letters = unicodedata.normalize("NFD", (name or "").lower())
    return " ".join("".join(c for c in letters if not unicodedata.category(c).startswith("M")).split())


@F.pandas_udf(T.StringType())
def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def likely_pairs(names: DataFrame, percent: int) -> DataFrame:
    """(state, first, other): pairs of names whose sizes and rarest sequences allow ``percent`` similarity, and all that reach it."""
    counts = names.select(F.explode("parts").alias("part")).groupBy("part").agg(F.count("*").alias("n"))
    ranked = names.select("first", F.explode("parts").alias("part")).join(counts, "part")
    rarest = ranked.groupBy("first").agg(F.array_sort(F.collect_list(F.struct("n", "part"))).alias("rarest"))
    size = F.size("parts")
    needed = size - F.ceil(size * percent / 100).cast("int") + 1
    keys = names.join(rarest, "first").select(
        "state", "first", size.alias("size"), F.posexplode(F.slice(F.col("rarest.part"), F.lit(1), needed)).alias("at", "part")
    )
    other = keys.select("state", "part", F.col("first").alias("other"), F.col("size").alias("other_size"), F.col("at").alias("other_at"))
    near = keys.join(other, ["state", "part"]).where("first < other")
    near = near.where((100 * F.col("other_size") >= percent * F.col("size")) & (100 * F.col("size") >= percent * F.col("other_size")))
    # From the rarest shared sequence on, the shorter rest of the two names bounds what they share.
    most = F.least(F.col("size") - F.col("at"), F.col("other_size") - F.col("other_at"))
    near = near.where((100 + percent) * most >= percent * (F.col("size") + F.col("other_size")))
    return near.select("state", "first", "other").distinct()


def providers_registered_twice(providers: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """(npi, match_npi, similarity): each provider's most similar other one in its state, where there is one.

    Similarity is the number of three-character sequences in both names over
    those in either, at least ``least``. Ties go to the smallest number.
    Providers without a name or a state take no part.
    """
    percent = round(100 * least)
    name, state = _plain_names("provider_name"), F.upper(F.trim("state"))
    named = providers.select("npi", state.alias("state"), name.alias("name")).where("state <> '' AND name <> ''")
    starts = F.sequence(F.lit(1), F.greatest(F.char_length("name") - 2, F.lit(1)))
    parts = F.array_sort(F.array_distinct(F.transform(starts, lambda at: F.substring("name", at, F.lit(3)))))
    named = stored(named.select("npi", "state", parts.alias("parts")), "provider_names")
    bearers = named.groupBy("state", "parts").agg(F.min("npi").alias("first"), F.count("*").alias("bearers"))
    names = stored(bearers, "distinct_names")

    near = likely_pairs(names, percent).join(names.select("state", "first", "parts"), ["state", "first"])
    others = names.select("state", F.col("first").alias("other"), F.col("parts").alias("other_parts"))
    near = near.join(others, ["state", "other"])
    size = F.size("parts")
    shared = F.size(F.array_intersect("parts", "other_parts"))
    either = size + F.size("other_parts") - shared
    pairs = near.where(100 * shared >= percent * either).select("first", "other", (shared / either).alias("similarity"))
    both = pairs.union(pairs.select("other", "first", "similarity"))
    best = both.groupBy("first").agg(F.min(F.struct((-F.col("similarity")).alias("distance"), "other")).alias("best"))
    best = best.select("first", F.col("best.other").alias("other"), (-F.col("best.distance")).alias("similarity"))
    return _matches(named, names, best)


def _matches(named: DataFrame, names: DataFrame, best: DataFrame) -> DataFrame:
    """The best match of every provider: another bearer of its name, or the smallest bearer of the most similar one."""
    members = named.join(names, ["state", "parts"])
    second = members.where("bearers > 1 AND npi <> first").groupBy("first").agg(F.min("npi").alias("second"))
    found = members.select("npi", "first").join(second, "first", "left").join(best, "first", "left")
    namesake = F.when(F.col("npi") == F.col("first"), F.col("second")).when(F.col("second").isNotNull(), F.col("first"))
    return found.select(
        "npi",
        F.coalesce(namesake, F.col("other")).alias("match_npi"),
        F.when(namesake.isNotNull(), 1.0).otherwise(F.col("similarity")).alias("similarity"),
    ).where("match_npi IS NOT NULL")
