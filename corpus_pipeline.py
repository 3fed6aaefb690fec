"""Prepare a folder's documents for training: filter, deduplicate, redact and pack.

``run(spark, folder)`` applies the stages to ``documents`` in turn.  Each
stage takes ``(spark, docs, folder)``; its result is stored as Parquet and read
again as the next one's documents.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readmit.llm import line_dedup, near_dedup, packing, quality, secret_scan
from readmit.llm.queries import word_vocabulary
from readmit.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scores = quality.score_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    rejected = materialize(scores.where("predicted = 0").select("doc_id").distinct(), "rejected-documents")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of repeated line runs."""
    return line_dedup.remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates; rows that share a doc_id are one document and stay or go together."""
    groups = near_dedup.find_near_duplicates(docs)
    dropped = materialize(groups.where("not kept").select("doc_id").distinct(), "dropped-duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its place in the training sequences."""
    return packing.pack_documents(docs, word_vocabulary())


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
