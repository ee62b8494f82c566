"""Preparation of text corpora for language-model training.

Quality rules, de-duplication, tokenising, packing, archives, page text and
exact vector search over tables of documents, pages and embeddings. Every
operator takes and returns DataFrames; ``jobs`` holds one
``(spark, data_dir)`` entry point per job.
"""
