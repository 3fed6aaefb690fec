"""The operators applied to the tables of a folder.

Each function takes ``(spark, folder)``; the folder holds ``documents``,
``pages``, ``embeddings`` and ``labels``.  Vocabulary files are read from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from readmit.llm import bpe, exact_dedup, fingerprints, line_dedup, near_dedup, near_vectors, packing, passages, quality, secret_scan, url_filter

#: What is known about some sites; a longer rule overrides a shorter one.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_vocabulary() -> str:
    """Path of the word-end BPE vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the documents with equal texts stays: the one with the largest doc_id."""
    return exact_dedup.find_copies(_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited forms, with their likeness."""
    return fingerprints.compare_edits(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; a quarter of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"), held_out)


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encoding_digests(_table(spark, folder, "documents"), word_vocabulary())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), word_vocabulary())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_dedup.find_near_duplicates(_table(spark, folder, "documents"), shingle_words=4)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without later copies of repeated line runs."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document."""
    return secret_scan.scan_secrets(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share with earlier ones."""
    return passages.find_repeated_passages(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is 0.98 or more."""
    return near_vectors.find_near_vectors(_table(spark, folder, "embeddings"))
