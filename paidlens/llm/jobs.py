"""Entry points of the corpus jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds documents, pages and embeddings as Parquet. Tokenizer
files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paidlens.llm import (
    bpe,
    html_text,
    lexical_search,
    line_dedup,
    packing,
    periodic_runs,
    personal_data,
    quality,
    simhash,
    substring_dedup,
    token_counts,
    topk,
    warc,
)
from paidlens.llm.columns import BLANK_RUN
from paidlens.sources.storage import job_dir

TOKEN_LIMIT = 2048
QUERY_STEP = 50


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _hex_sha256(column: str) -> Column:
    return F.sha2(F.col(column), 256)


def run_repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, symbols and repeated passages of every document, and whether it is fit for training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.measure_repetition(docs).drop("text")


def run_sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in as few sequences of 1,024 tokens as best fit needs."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return packing.pack(packing.token_pieces(docs, _tokenizer("byte_bpe_50k.json"), with_ids=False))


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that repeat an earlier run of lines, and a digest of the text left."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_removed", _hex_sha256("text").alias("kept_sha256")
    )


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat an earlier passage, and a digest of those left."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    cut = substring_dedup.drop_repeated_passages(docs)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), BLANK_RUN, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def run_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    docs, ranks = _table(spark, data_dir, "documents").select("doc_id", "text"), _tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode_ids(bpe.encode_texts(docs, ranks).drop("text"), ranks)
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        _hex_sha256("ids").alias("ids_sha256"),
        _hex_sha256("decoded").alias("decoded_sha256"),
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near copies."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit; counts are kept for the next run."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    cache = job_dir(spark, "token_counts", hashlib.sha256(data_dir.encode()).hexdigest()[:16])
    counted = token_counts.count_tokens(docs, _tokenizer("word_bpe_49k.json"), cache)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def run_page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, give each record its own gzip member, and list what the archives hold."""
    folder = job_dir(spark, "archives", uuid.uuid4().hex)
    warc.write_archives(_table(spark, data_dir, "pages"), f"{folder}/streams")
    warc.normalise_archives(spark, f"{folder}/streams", f"{folder}/records")
    return warc.read_archives(spark, f"{folder}/records").drop("html", "url")


def run_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, without navigation, adverts and other side parts."""
    text = html_text.extract_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return text.withColumn("n_chars", F.char_length("text").cast("long"))


def run_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return topk.top_inner_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def _spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: how many spans of each kind the patterns find, and all spans."""
    marked = personal_data.mark_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    found = marked.withColumn("by_pattern", F.filter("personal_data", lambda s: s["by_pattern"]))

    def count(kind: str) -> Column:
        return F.size(F.filter("by_pattern", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(_spans_text(F.col("by_pattern")), 256).alias("base_sha256"),
        _spans_text(F.col("personal_data")).alias("spans"),
    )


def run_lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.ranked_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def summarise_periodic_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the strongest, and digests of all runs and of the collapsed text."""
    found = periodic_runs.collapse_periodic_runs(docs.select("doc_id", "text"))
    run, best = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")), F.col("strongest_run")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[best[name].alias(name) for name in ("start", "length", "period")],
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", run), ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"),
    )


def run_periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periodic runs of every document as it stands."""
    return summarise_periodic_runs(_table(spark, data_dir, "documents"))
