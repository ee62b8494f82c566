"""Token counts with a cache keyed by content digest and tokenizer version."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paidlens.llm.bpe import share_file
from paidlens.llm.columns import BLANK_RUN, under_plain_names, with_text_columns
from paidlens.sources.storage import is_directory

CACHE_SCHEMA = "digest string, tokenizer string, n_tokens long"
REMEMBERED_WORDS = 1_000_000

# Unicode white space. A word with the white space before it is counted on its own.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WORD = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer file; a changed file never meets counts of the old one."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def normalised(text_col: str) -> Column:
    """Text with each run of blanks as one space and none at the ends; null as empty.

    The tokenizer drops white space between words, so this never changes a count.
    """
    return F.trim(F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), BLANK_RUN, " "))


@lru_cache(maxsize=1)
def _loaded(path: str, version: str) -> tuple:
    """The tokenizer and the counts of words it has met, kept while the worker process lives."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def _count_words(place: Callable[[], str], version: str) -> Callable:
    """Count tokens word by word, encoding only words that the process has not met."""

    def count(texts: list) -> list[list[int]]:
        tokenizer, known = _loaded(place(), version)
        words = [WORD.findall(text) for text in texts]
        new = list({word for text in words for word in text}.difference(known))
        for start in range(0, len(new), 4096):
            part = new[start : start + 4096]
            known.update(zip(part, map(len, tokenizer.encode_batch_fast(part, add_special_tokens=False))))
        counts = [sum(map(known.__getitem__, text)) for text in words]
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        return [counts]

    return lambda: count


def read_cache(spark: SparkSession, cache_dir: str) -> DataFrame:
    """Stored counts, one row per digest and tokenizer; empty where nothing is stored yet."""
    if not is_directory(spark, cache_dir):
        return spark.createDataFrame([], CACHE_SCHEMA)
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    return stored.groupBy("digest", "tokenizer").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` and ``n_tokens``, encoding only texts new to the cache.

    Texts are joined to the cache by the digest of their normalised content
    and the tokenizer's version. Each distinct miss is encoded once and
    appended to ``cache_dir``. A null text counts as an empty one. Repeated
    rows are each returned; an empty table gives an empty result. Existing
    columns named n_bytes or n_tokens are replaced.
    """

    def count(plain: DataFrame, text_col: str) -> DataFrame:
        return _counted(plain, tokenizer_path, cache_dir, text_col)

    return under_plain_names(docs, [text_col], count)


def _counted(docs: DataFrame, tokenizer_path: str, cache_dir: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer_path)
    content = F.sha2(normalised(text_col), 256)
    keyed = docs.select(
        "*", F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), content.alias("digest")
    )
    known = read_cache(spark, cache_dir).where(F.col("tokenizer") == version)
    texts = docs.select(content.alias("digest"), normalised(text_col).alias("content"))
    texts = texts.groupBy("digest").agg(F.first("content").alias("content"))
    misses = texts.join(known, "digest", "left_anti")
    field = T.StructType([T.StructField("n_tokens", T.LongType())])
    counted = with_text_columns(misses, "content", field, _count_words(share_file(spark, tokenizer_path), version))
    counted.select("digest", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_dir)
    stored = read_cache(spark, cache_dir).where(F.col("tokenizer") == version)
    return keyed.join(stored.select("digest", "n_tokens"), "digest", "left").drop("digest")
