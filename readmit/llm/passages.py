"""Near-duplicate passages, found by compact windows.

A passage is a run of word shingles.  Under one hash function all runs whose
least hash lies at the same shingle form one window of the text's Cartesian
tree; a text of n shingles has about 2n / t windows that hold runs of t or
more.  Two passages with equal least hashes lie in windows with equal keys, so
an equi-join on keys finds passages that share a signature, for several hash
functions.  The shingles around the common one are then compared.

Each signature's documents are first compared with the smallest one.  That may
only share a phrase with them, or be a looser copy.  Those that it does not
match are grouped again, by the least hashes of the shingles beside the common
one, and compared with the smallest member of each finer group.  The number of
comparisons therefore follows the number of windows, never that of pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from readmit.llm.words import mix, shingle_hashes, text_slices, word_hashes
from readmit.session import materialize

HASHES = 6  # passages of equal length with 80 % common shingles share 2/3 of their union: all miss with a chance of (1/3)**6
SIDE_HASHES = 3  # least hashes on either side of a window's least shingle, of which copies share two
LEAST_WORDS = 50


def _slide(pick, values: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``size`` values."""
    width = 1
    while 2 * width <= size:
        values, width = pick(values[:-width], values[width:]), 2 * width
    rest = size - width
    return pick(values[:-rest], values[rest:]) if rest else values


def compact_windows(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions that are the least of some run of ``size`` values, with the first and last position of the runs they rule.

    Zeros separate texts.  Of equal values the leftmost rules.
    """
    if len(values) < size:
        return (np.zeros(0, np.int64),) * 3
    low = _slide(np.minimum, values, size)
    edge = np.zeros(size - 1, np.uint64)
    least = np.flatnonzero(values == _slide(np.maximum, np.concatenate((edge, low, edge)), size))
    at, value = least.tolist(), values[least].tolist()
    first, last, open_ = [0] * len(at), [len(values) - 1] * len(at), []
    for i, v in enumerate(value):
        while open_ and value[open_[-1]] > v:
            last[open_.pop()] = at[i] - 1
        first[i] = at[open_[-1]] + 1 if open_ else 0
        open_.append(i)
    first, last = np.array(first, np.int64), np.array(last, np.int64)
    good = (last - first + 1 >= size) & (values[least] > 0)
    return least[good], first[good], last[good]


def _values(hashes: np.ndarray, seed: int) -> np.ndarray:
    """The values of shingles under one hash function; never zero."""
    return mix(hashes + np.uint64(seed + 1)) | np.uint64(1)


def _windows(docs: DataFrame, shingle_words: int, size: int) -> DataFrame:
    """Keys of all compact windows, with the document and the place of the window's least shingle."""

    def found(batches):
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for row, raw, at in text_slices(batch["text"]):
                words, first, _ = word_hashes(raw, at)
                hashes, to = shingle_hashes(words, first, shingle_words)
                owner = np.repeat(np.arange(len(to) - 1), np.diff(to))
                place = np.arange(len(hashes)) + owner + 1  # leaves a zero before each text
                text_at = to[:-1] + np.arange(len(to) - 1) + 1
                for seed in range(HASHES):
                    values = np.zeros(len(hashes) + len(to), np.uint64)
                    values[place] = _values(hashes, seed)
                    least, _, _ = compact_windows(values, size)
                    text = np.searchsorted(text_at, least, "right") - 1
                    key = mix(values[least] + np.uint64(seed)).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(ids[row + text]), pa.array((least - text_at[text]).astype(np.int32))], ["key", "doc_id", "at"])

    return docs.mapInArrow(found, "key long, doc_id long, at int")


def _around(windows: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """Add to windows (key, doc_id, at, open) what lies around their least shingle: a digest of all and finer keys.

    Finer keys hold two least hashes of one side, which keeps documents apart
    that share no more than a phrase.  A passage reaches half its least size to
    the left or right of any of its shingles, so copies agree on one side at
    least.
    """
    half = size // 2 + 1

    def found(batches):
        for batch in batches:
            for doc, shingles, rows in zip(batch["doc_id"].to_pylist(), batch["shingles"], batch["windows"]):
                hashes = np.frombuffer(shingles.as_buffer(), np.uint32).astype(np.uint64)
                key, at, open_ = (rows.values.field(name).to_numpy(zero_copy_only=False) for name in ("key", "at", "open"))
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_values(hashes, HASHES))))
                around = sums[np.minimum(at + size, len(hashes))] - sums[np.maximum(at - size + 1, 0)]
                finer = np.zeros((len(at), 2 * SIDE_HASHES), np.uint64)
                least = [_slide(np.minimum, _values(hashes, HASHES + k), half) for k in range(SIDE_HASHES)] if len(hashes) >= half else []
                for pair, (one, other) in enumerate(combinations(least, 2)):
                    for side, start in enumerate((at - half + 1, at)):
                        whole = (start >= 0) & (start < len(one))
                        beside = mix(one[start[whole]] + np.uint64(2 * pair + side)) + other[start[whole]]
                        finer[whole, 2 * pair + side] = mix(key[whole].view(np.uint64) + mix(beside)) | np.uint64(1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, finer.size + 1, finer.shape[1]), pa.int32()), pa.array(finer.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(np.full(len(at), doc)), pa.array(at), pa.array(open_), pa.array(around.view(np.int64)), lists],
                    ["key", "doc_id", "at", "open", "around", "finer"])

    listed = windows.groupBy("doc_id").agg(F.collect_list(F.struct("key", "at", "open")).alias("windows"))
    return listed.join(texts.hint("merge"), "doc_id").mapInArrow(found, "key long, doc_id long, at int, open boolean, around long, finer array<long>")


def common_passages(x: np.ndarray, y: np.ndarray, size: int) -> list[tuple[int, int, float]]:
    """Parts of x, in which at least 80 % of ``size`` or more shingles occur in y: first, end, share.

    Each is the longest such part, without ends of which at most half occurs in
    y; what lies before and after it is searched in turn.
    """
    common = np.isin(x, y)
    out, todo = [], [(0, len(x))]
    while todo:
        lo, hi = todo.pop()
        part = common[lo:hi]
        if part.sum() < 0.8 * size:
            continue
        sums = np.concatenate(([0], np.cumsum(np.where(part, 1, -4))))  # no less at the end than at the start: 80 % in between
        first = np.searchsorted(-np.minimum.accumulate(sums), -sums)  # the first start for each end
        end = int((np.arange(len(sums)) - first).argmax())
        start = int(first[end])
        if end - start < size:
            continue
        half = np.concatenate(([0], np.cumsum(np.where(part[start:end], 1, -1))))
        cut = int(half[: len(half) - size].argmin())
        start, end = start + cut, start + cut + size + int(half[cut + size :].argmax())
        out.append((lo + start, lo + end, float(part[start:end].mean())))
        todo += [(lo, lo + start), (lo + end, hi)]
    return sorted(out)


def find_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, shingle_words: int = 5) -> DataFrame:
    """Passages of ``least_words`` or more words that a document shares with an earlier one.

    Returns doc_id, first_word and end_word of the passage (words from 0, the
    end exclusive), match_doc_id (a document with a smaller id that has it)
    and likeness (the share of its shingles found there, 0.8 or more).  A
    document is compared further only where no passage was found yet, so the
    work grows with the documents, not with their pairs.  Null, empty and
    short texts have no passages; repeats within one document don't count, and
    rows that repeat a doc_id are taken as one document.
    """
    size = least_words - shingle_words + 1
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    # Both sides of the join read the same shuffled windows.
    windows = _windows(docs, shingle_words, size).repartition("key")
    heads = (
        windows.groupBy("key").agg(F.min(F.struct("doc_id", "at")).alias("match"), F.max("doc_id").alias("last"), F.count("*").alias("holders"))
        .where("match.doc_id < last").drop("last"))
    holders = materialize(windows.join(heads, "key"), "window-holders")

    def shingled(batches):
        for batch in batches:
            rows = []
            for _, raw, at in text_slices(batch["text"]):
                words, first, _ = word_hashes(raw, at)
                hashes, to = shingle_hashes(words, first, shingle_words)
                rows += [(hashes[i:j] >> np.uint64(32)).astype(np.uint32).tobytes() for i, j in zip(to[:-1], to[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.binary())], ["doc_id", "shingles"])

    def compared(batches):
        for batch in batches:
            rows = []
            for i, j, lo, x, y in zip(*(batch[c].to_pylist() for c in ("doc_id", "match_doc_id", "lo")), batch["x"], batch["y"]):
                x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
                rows += [(i, lo + a, lo + b + shingle_words - 1, j, share) for a, b, share in common_passages(x, y, size)]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names, types = ["doc_id", "first_word", "end_word", "match_doc_id", "likeness"], [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.float64()]
    ids = materialize(holders.select("doc_id").distinct(), "compared-documents")
    texts = materialize(docs.join(ids, "doc_id", "left_semi").mapInArrow(shingled, "doc_id long, shingles binary"), "shingle-sequences")

    def matched(found: DataFrame) -> DataFrame:
        """Compare pairs of windows (doc_id, at, match_doc_id, match_at) of different documents."""
        start = lambda c: F.greatest(F.min(c) - (size - 1), F.lit(0))
        pairs = materialize(
            found.groupBy("doc_id", "match_doc_id").agg(
                start("at").alias("lo"), (F.max("at") + size).alias("hi"), start("match_at").alias("match_lo"), (F.max("match_at") + size).alias("match_hi")), "window-pairs")
        only = lambda column: texts.join(materialize(pairs.select(F.col(column).alias("doc_id")).distinct(), "paired-documents"), "doc_id", "left_semi")
        part = lambda lo, hi: F.substring("shingles", F.col(lo) * 4 + 1, (F.col(hi) - F.col(lo)) * 4)
        # Sequences are joined by shuffling at every size; only those in a pair are shuffled.
        left = only("doc_id").join(pairs.hint("merge"), "doc_id").withColumn("x", part("lo", "hi")).drop("shingles")
        return materialize(
            left.join(only("match_doc_id").withColumnRenamed("doc_id", "match_doc_id").hint("merge"), "match_doc_id").withColumn("y", part("match_lo", "match_hi"))
            .select("doc_id", "match_doc_id", "lo", "x", "y")
            .mapInArrow(compared, "doc_id long, first_word int, end_word int, match_doc_id long, likeness double").distinct(), "passages")

    later = holders.where("doc_id != match.doc_id")
    passages = matched(later.select("doc_id", "at", F.col("match.doc_id").alias("match_doc_id"), F.col("match.at").alias("match_at")))
    settled = materialize(passages.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "end_word")).alias("passages")), "settled")
    within = F.exists("passages", lambda p: (p["first_word"] <= F.col("at")) & (F.col("at") < p["end_word"]))
    others = later.where("holders > 2").select("key", "doc_id", "at").join(settled, "doc_id", "left").withColumn("open", ~F.coalesce(within, F.lit(False))).drop("passages")
    open_keys = materialize(others.where("open").select("key").distinct(), "open-keys")
    around = _around(others.join(open_keys, "key", "left_semi"), texts, size)
    # Of settled documents that are equal around a window one is enough to compare others with.
    distinct = around.groupBy("key", "around", F.when(F.col("open"), F.col("doc_id")).alias("own")).agg(F.min(F.struct("doc_id", "at", "open", "finer")).alias("one"))
    members = materialize(distinct.select(F.explode("one.finer").alias("key"), "one.doc_id", "one.at", "one.open").where("key != 0"), "finer-windows")
    # Settled members may be somebody's match too, but only groups with an open one go on.
    heads = members.groupBy("key").agg(F.min(F.struct("doc_id", "at")).alias("match"), F.max("doc_id").alias("last"), F.max("open").alias("open"))
    heads = materialize(heads.where("open and match.doc_id < last").select("key", "match"), "group-heads")
    found = members.where("open").join(heads, "key").where("doc_id != match.doc_id")
    return passages.union(matched(found.select("doc_id", "at", F.col("match.doc_id").alias("match_doc_id"), F.col("match.at").alias("match_at")))).distinct()
