"""Exact duplicates by composable polynomial fingerprints.

A text's bytes are hashed in chunks side by side; chunk hashes combine by
shifting each with the power of the bytes behind it, so a huge text never
needs more than chunk-sized sums.  Texts whose fingerprints agree are then
compared chunk by chunk, and only equal ones are called copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from readmit.llm.words import text_slices
from readmit.session import materialize

CHUNK_BYTES = 1 << 16
_MODULI = (2147483647, 2147483629)  # the two largest primes below 2**31: a sum over one chunk fits in 64 bits
_BASES = (1103515245, 1566083941)


def _place_values(base: int, modulus: int) -> np.ndarray:
    out = np.empty(CHUNK_BYTES, np.uint64)
    value = 1
    for i in range(CHUNK_BYTES):
        out[i], value = value, value * base % modulus
    return out


def combine(left: int, right: int, right_bytes: int, which: int = 0) -> int:
    """Fingerprint of two joined texts from the fingerprints of the parts."""
    return (left * pow(_BASES[which], right_bytes, _MODULI[which]) + right) % _MODULI[which]


def fingerprints(texts: pa.Array, places: list[np.ndarray]) -> np.ndarray:
    """The 62-bit fingerprint of each text (null counts as empty)."""
    out = np.zeros(len(texts), np.int64)
    for row, raw, at in text_slices(texts):
        size = np.diff(at)
        chunks = -(-size // CHUNK_BYTES)
        owner = np.repeat(np.arange(len(size)), chunks)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        start = at[owner] + number * CHUNK_BYTES
        end = np.minimum(start + CHUNK_BYTES, at[owner + 1])
        if not len(start):
            continue
        behind = np.repeat(end - 1, end - start) - np.arange(len(raw))
        value = raw.astype(np.uint64) + np.uint64(1)
        for which in (0, 1):
            part = np.add.reduceat(value * places[which][behind], start) % np.uint64(_MODULI[which])
            whole = [0] * len(size)
            for i, h, n in zip(owner.tolist(), part.tolist(), (end - start).tolist()):
                whole[i] = combine(whole[i], h, n, which) if whole[i] else h
            out[row : row + len(size)] = (out[row : row + len(size)] << 31) | np.array(whole, np.int64)
    return out


def find_copies(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Group documents with identical texts and keep the one with the largest doc_id.

    Returns one row per input row: doc_id, keep_id, group_size, kept,
    text_sha256.  A null text equals an empty one.  Rows that repeat a doc_id
    with the same text are copies of each other and all count as kept when
    that id is.  An empty table gives no rows; other columns are ignored.
    """

    def hashed(batches):
        places = [_place_values(b, m) for b, m in zip(_BASES, _MODULI)]
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(fingerprints(batch["text"], places)), batch["n_bytes"], batch["text_sha256"]],
                ["doc_id", "fingerprint", "n_bytes", "text_sha256"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    marks = materialize(
        texts.select("doc_id", F.octet_length("text").alias("n_bytes"), F.sha2("text", 256).alias("text_sha256"), "text")
        .mapInArrow(hashed, "doc_id long, fingerprint long, n_bytes int, text_sha256 string"),
        "fingerprints",
    )
    print_key = ["fingerprint", "n_bytes"]
    shared = materialize(marks.groupBy(*print_key).count().where("count > 1").drop("count"), "shared-fingerprints")
    # Stream the chunks of texts that share a fingerprint: all are equal if each chunk's least and greatest bytes are.
    number = F.explode(F.expr(f"sequence(0, int(greatest(n_bytes - 1, 0) div {chunk_bytes}))"))
    members = marks.join(shared, print_key).select("doc_id", *print_key).distinct()
    chunk = F.substring(F.col("text").cast("binary"), F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes))
    equal = (
        texts.join(members, "doc_id")
        .where(F.octet_length("text") == F.col("n_bytes"))
        .withColumn("chunk", number)
        .groupBy(*print_key, "chunk").agg(F.min(chunk).alias("least"), F.max(chunk).alias("greatest"))
        .groupBy(*print_key).agg(F.every(F.col("least") == F.col("greatest")).alias("equal"))
    )
    # A group in which unequal texts met by chance is split by digest.
    split = F.when(F.col("equal"), F.lit("")).otherwise(F.col("text_sha256")).alias("part")
    members = marks.join(materialize(equal, "compared-fingerprints"), print_key, "left").select(
        "doc_id", *print_key, "text_sha256", F.when(F.col("equal").isNull(), None).otherwise(split).alias("part"))
    groups = materialize(
        members.where("part is not null").groupBy(*print_key, "part")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "copy-groups")
    keep = F.coalesce("keep_id", "doc_id")
    return members.join(groups, [*print_key, "part"], "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("doc_id") == keep).alias("kept"), "text_sha256")
