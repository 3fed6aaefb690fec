"""Pack tokenized documents into as few fixed-size training sequences as possible.

How pieces are packed depends only on how many there are of each length, and
lengths are bounded by the sequence size.  So the plan is made once from that
small table of counts: pieces above a third of the capacity are matched in
twos, smaller ones fill the remaining gaps, tightest gap first.  Each piece
then finds its place from its length and its number among pieces of that
length, without any task seeing more than its share.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from readmit.llm.bpe import shared_encoder, slices
from readmit.session import materialize

CAPACITY = 2048
GROUP_ROWS = 500_000  # pieces of one length that are numbered in one task


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Decide where the pieces of each length go.

    Takes the number of pieces of each length (1 to capacity).  Returns rows
    (length, first, per_sequence, sequence, offset): pieces of that length
    numbered from ``first`` on fill consecutive sequences from ``sequence``
    on, ``per_sequence`` in each, the first of them at ``offset``.
    """
    left = {n: c for n, c in counts.items() if c}
    used = dict.fromkeys(left, 0)
    rows: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free space -> (first sequence, number of sequences)
    order: list[int] = []  # free spaces in use, ascending
    sequences = 0

    def free(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                gaps[gap] = []
                insort(order, gap)
            gaps[gap].append((first, number))

    def put(length: int, each: int, first: int, number: int, gap: int, pieces: int) -> None:
        rows.append((length, used[length], each, first, capacity - gap))
        used[length] += pieces
        left[length] -= pieces
        full = pieces // each
        free(gap - each * length, first, full)
        if pieces % each:
            free(gap - pieces % each * length, first + full, 1)
            full += 1
        free(gap, first + full, number - full)

    large = sorted(n for n in left if 3 * n > capacity)
    for a in reversed(large):  # match the largest with the largest that fits beside it
        while left[a]:
            at = bisect_left(large, capacity - a + 1) - 1
            while at >= 0 and left[large[at]] < 1 + (large[at] == a):  # a piece is no partner of its own
                at -= 1
            b = large[at] if at >= 0 else 0
            number = min(left[a], left[b]) if b and b != a else left[a] // 2 if b else left[a]
            first = sequences
            if not b or not number:  # alone
                number = left[a]
                sequences += number
                put(a, 1, first, number, capacity, number)
                continue
            sequences += number
            for length, offset in ((a, 0), (b, a)):
                rows.append((length, used[length], 1, first, offset))
                used[length] += number
                left[length] -= number
            free(capacity - a - b, first, number)
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            at = bisect_left(order, n)
            if at == len(order):
                each = capacity // n
                number = -(-left[n] // each)
                sequences += number
                put(n, each, sequences - number, number, capacity, left[n])
                continue
            gap = order[at]
            first, number = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], order[at]
            put(n, gap // n, first, number, gap, min(left[n], gap // n * number))
    return np.array(rows, np.int64).reshape(-1, 5)


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Tokenize every text, add ``end_id`` and cut what exceeds the capacity: doc_id, piece, start, length, ids_crc32."""
    encoder = shared_encoder(docs, vocabulary)
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        bpe = encoder()
        for batch in batches:
            for part in slices(batch):
                rows = []
                for i, ids in zip(part["doc_id"].to_pylist(), bpe.encode(part["text"].to_pylist())):
                    ids += end
                    rows += [(i, k, k * capacity, len(p) // 4, zlib.crc32(p)) for k, p in enumerate(ids[at : at + 4 * capacity] for at in range(0, len(ids), 4 * capacity))]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    names, types = ["doc_id", "piece", "start", "length", "ids_crc32"], [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset.  Null and empty texts are one piece that holds only
    the end id.  Repeated rows are packed like different ones.  An empty table
    gives no rows.
    """
    pieces = materialize(cut_pieces(docs, vocabulary, capacity), "pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most one row per length
    groups = max(1, -(-max(counts.values(), default=0) // GROUP_ROWS))
    plan = plan_sequences(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    starts = plan[:, 0] << 44 | plan[:, 1]

    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("group")
    sizes = pieces.groupBy("length", group).count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("length", "group", F.coalesce(before, F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece")) - 1
    numbered = pieces.withColumn("group", group).withColumn("number", number).join(sizes, ["length", "group"])

    def placed(batches):
        for batch in batches:
            length, number = (batch[c].to_numpy() for c in ("length", "number"))
            row = plan[np.searchsorted(starts, length << 44 | number, "right") - 1]
            beyond, each = number - row[:, 1], row[:, 2]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(row[:, 3] + beyond // each), pa.array(row[:, 4] + beyond % each * length)],
                [*kept, "sequence_id", "offset"])

    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return numbered.select(*kept, (F.col("number") + F.col("before")).cast("long").alias("number")).mapInArrow(
        placed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
