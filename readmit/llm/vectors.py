"""Tables of vectors (vec_id, label, embedding) and their numpy form."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

COLUMNS = ("vec_id", "label", "embedding")


def one_row_per_id(vectors: DataFrame) -> DataFrame:
    """vec_id, label and embedding; of rows that repeat an id the greatest label, then vector, stays."""
    last = vectors.select(*COLUMNS).groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("row"))
    return last.select("vec_id", "row.label", "row.embedding")


def within(vector: Column, limit: float) -> Column:
    """Whether a vector exists and all its components are numbers of a size below ``limit``."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < limit)), F.lit(False))


def padded(rows: DataFrame) -> tuple[DataFrame, int]:
    """The rows with zeros behind shorter embeddings, and the common length."""
    length = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    missing = F.array_repeat(F.lit(0).cast("float"), F.lit(length) - F.size("embedding"))
    return rows.withColumn("embedding", F.when(F.size("embedding") < length, F.concat("embedding", missing)).otherwise(F.col("embedding"))), length


def matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), -1)


def with_part(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Deal each label's rows into parts of about ``size`` rows by a hash of ``keys``."""
    parts = rows.groupBy("label").agg(F.ceil(F.count("*") / size).alias("parts"))
    return rows.join(parts, "label").withColumn("part", F.expr(f"pmod(xxhash64({', '.join(keys)}), parts)")).drop("parts")
