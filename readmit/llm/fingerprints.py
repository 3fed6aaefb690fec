"""Document fingerprints: the k smallest hashes of a text's byte windows.

The sketch of joined parts is the k smallest values of the parts' sketches,
so fingerprints can be computed per part and merged.  They estimate how much
two texts resemble or contain each other and how many distinct windows a text
has.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from readmit.llm.words import text_slices, window_hashes

SKETCH_SIZE = 128
WINDOW_BYTES = 12
ID_BLOCK = 4096  # documents whose ids share this block are put next to each other in one task


def sketch(raw: np.ndarray, k: int = SKETCH_SIZE, window: int = WINDOW_BYTES) -> np.ndarray:
    """The k smallest distinct 32-bit window hashes of a text's bytes, ascending."""
    hashes = (window_hashes(raw, window) >> np.uint64(32)).astype(np.uint32)
    bound = 1 << 32
    if len(hashes) > 8 * k:
        bound = (bound * 3 * k) // len(hashes)
    while True:  # look below a bound first; raise it if many windows repeat
        low = np.unique(hashes[hashes < bound] if bound < 1 << 32 else hashes)
        if len(low) >= k or bound >= 1 << 32:
            return low[:k]
        bound *= 8


def merge(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> np.ndarray:
    """Sketch of two parts taken together."""
    return np.union1d(a, b)[:k]


def distinct_windows(a: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct windows; exact below k."""
    return float(len(a)) if len(a) < k else (k - 1) * 2.0**32 / (float(a[k - 1]) + 1)


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of the union's windows that both texts have; 1 for two empty texts."""
    both = merge(a, b, k)
    if not len(both):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, True), both, True)) / len(both)


def containment(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of a's windows that b has too; 1 for an empty a."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b, k) * distinct_windows(merge(a, b, k), k) / distinct_windows(a, k))


def encode(a: np.ndarray) -> str:
    """A sketch as text: base64 of its little-endian 32-bit values."""
    return base64.b64encode(a.astype("<u4").tobytes()).decode()


def decode(text: str) -> np.ndarray:
    """The sketch written by ``encode``."""
    return np.frombuffer(base64.b64decode(text), "<u4")


def with_next(docs: DataFrame) -> DataFrame:
    """Put beside each text (doc_id, text) the text of the next doc_id; the first follows the last.

    Rows are dealt out by blocks of ids, and each block also gets the next
    block's first row, so no task sees more than a block.  The list of first
    rows has one short row per block.
    """
    block = F.floor(F.col("doc_id") / ID_BLOCK)
    order = Window.orderBy("block")
    heads = docs.groupBy(block.alias("block")).agg(F.min("doc_id").alias("head")).select(
        "head", F.coalesce(F.lag("block").over(order), F.max("block").over(Window.partitionBy())).alias("before"))
    own = F.struct(block.alias("block"), F.lit(0).alias("copy"))
    places = F.when(F.col("before").isNull(), F.array(own)).otherwise(
        F.array(own, F.struct(F.col("before").alias("block"), F.lit(1).alias("copy"))))
    rows = docs.join(F.broadcast(heads), docs["doc_id"] == heads["head"], "left").select("doc_id", "text", F.explode(places).alias("to"))
    following = F.lead("text").over(Window.partitionBy("to.block").orderBy("to.copy", "doc_id"))
    return rows.withColumn("next_text", following).where("to.copy = 0").drop("to")


def compare_edits(docs: DataFrame, k: int = SKETCH_SIZE, window: int = WINDOW_BYTES) -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare both and the next document.

    The edit replaces the last quarter of the code points by the start of the
    next document.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next and n_windows (estimated
    distinct windows).  Null counts as empty; an empty text has an empty
    fingerprint, which resembles only empty ones; a text shorter than a window
    is one window.  Repeated doc_ids follow each other in any order.
    """

    def compared(batches):
        for batch in batches:
            for part in _split(batch):
                marks = []
                for name in ("text", "edited", "next_text"):
                    marks.append([sketch(raw[i:j], k, window) for _, raw, at in text_slices(part[name]) for i, j in zip(at[:-1], at[1:])])
                own, edited, after = marks
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["n_chars"], part["edited_sha256"],
                     pa.array([encode(x) for x in own], pa.string()), pa.array([encode(x) for x in edited], pa.string()),
                     pa.array([resemblance(x, y, k) for x, y in zip(own, edited)], pa.float64()),
                     pa.array([resemblance(x, y, k) for x, y in zip(own, after)], pa.float64()),
                     pa.array([distinct_windows(x, k) for x in own], pa.float64())],
                    ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "n_windows"])

    pairs = with_next(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")))
    n = F.char_length("text")
    cut = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    return pairs.withColumns({"n_chars": n.cast("long"), "edited": edited}).withColumn("edited_sha256", F.sha2("edited", 256)).mapInArrow(
        compared,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, n_windows double")


def _split(batch: pa.RecordBatch, rows: int = 500):
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def merge_fingerprints(marks: DataFrame, key: str, k: int = SKETCH_SIZE) -> DataFrame:
    """Sketch of all documents of each key from their fingerprints: columns key, fingerprint.

    Each task first keeps k values per key, so a key with most documents costs no more than others.
    """

    def merged(batches):
        best: dict = {}
        for batch in batches:
            for name, text in zip(batch[key].to_pylist(), batch["fingerprint"].to_pylist()):
                best[name] = merge(best.get(name, np.zeros(0, np.uint32)), decode(text or ""), k)
        yield pa.RecordBatch.from_arrays([pa.array(best, marks_type), pa.array([encode(x) for x in best.values()], pa.string())], [key, "fingerprint"])

    from pyspark.sql.pandas.types import to_arrow_type

    marks_type = to_arrow_type(marks.schema[key].dataType)
    schema = f"`{key}` {marks.schema[key].dataType.simpleString()}, fingerprint string"
    parts = marks.select(key, "fingerprint").mapInArrow(merged, schema)
    return parts.repartition(key).mapInArrow(merged, schema)
