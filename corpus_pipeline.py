"""Prepares a corpus for training: from raw documents to packed sequences.

``STAGES`` names the steps in order. Each takes (spark, docs, data_dir),
works on all documents that the step before kept, and returns a DataFrame;
all but the last return documents with their columns unchanged in name. Run
the whole pipeline with ``run(spark, data_dir)``, where ``data_dir`` holds
documents.parquet and the environment variable TOKENIZER_DIR names the folder
of tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paidlens.llm import line_dedup, packing, quality, simhash, substring_dedup
from paidlens.llm.columns import under_plain_names
from paidlens.sources.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are long enough and do not mostly repeat themselves."""
    return under_plain_names(
        docs, ["text"], lambda plain, text: quality.measure_repetition(plain, text).where("kept").select(*plain.columns)
    )


def line_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete runs of lines that an earlier place has already."""
    return under_plain_names(
        docs, ["doc_id", "text"], lambda plain, *used: line_dedup.drop_repeated_lines(plain, *used).select(*plain.columns)
    )


def near_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    return simhash.keep_one_per_group(docs)


def passage_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete words of passages that an earlier place has already."""
    return under_plain_names(
        docs, ["doc_id", "text"], lambda plain, *used: substring_dedup.drop_repeated_passages(plain, *used).select(*plain.columns)
    )


def sequence_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and place their pieces, token ids included, in full training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.token_pieces(docs.select("doc_id", "text"), tokenizer))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_deduplication", line_deduplication),
    ("near_deduplication", near_deduplication),
    ("passage_deduplication", passage_deduplication),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is stored for the next."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
