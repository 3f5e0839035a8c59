"""Readers for corpus tables, each stored as a `<name>.parquet` file or directory."""

import os

from pyspark.sql import DataFrame, SparkSession

from cellmeter.llm.bpe import Tokenizer

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages table (page_id, url, html)."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items (item_id, text) that must be excluded from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def load_multilingual_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Tokenizer.from_rank_file(os.path.join(tokenizer_dir, MULTILINGUAL_RANKS))
