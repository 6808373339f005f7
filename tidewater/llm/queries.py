"""Corpus jobs over a folder of Parquet tables: each applies one operator to the whole of ``documents``."""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import benchmark_leaks, byte_encoding, common_lines, exact_copies, licenses, minhash, near_copies
from tidewater.llm import personal_data as personal
from tidewater.llm import quality as qualities
from tidewater.llm import token_counts as counts
from tidewater.llm import toxicity as toxic

LINE_BATCHES = 4


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact token counts, from the counts at every prefix."""
    return counts.token_counts(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"))


def byte_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids and their decoding, as digests."""
    return byte_encoding.encoding_digests(_table(spark, folder, "documents"), _vocabulary("byte_bpe_multi_50k.tiktoken"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Equal texts and the document that stays for each."""
    return exact_copies.exact_copies(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints and connected near-duplicates."""
    return near_copies.simhash_groups(_table(spark, folder, "documents"))


def shingle_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents connected by shared word shingles."""
    return minhash.minhash_groups(_table(spark, folder, "documents"))


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Texts without the lines that ten or more documents share; the files of ``documents`` arrive in a few batches."""
    files = sorted(map(unquote, _table(spark, folder, "documents").inputFiles()))  # Spark names them URL-encoded
    size = -(-len(files) // LINE_BATCHES)
    batches = [spark.read.parquet(*files[i : i + size]) for i in range(0, len(files), size)]
    return common_lines.common_line_report(batches, min_documents=10, min_chars=1)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Co-trained quality scores."""
    return qualities.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def benchmark_places(spark: SparkSession, folder: str) -> DataFrame:
    """Places of benchmark passages in documents."""
    return benchmark_leaks.benchmark_places(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data."""
    return personal.personal_data_report(_table(spark, folder, "documents"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores."""
    return toxic.toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices."""
    return licenses.license_report(_table(spark, folder, "documents"))
