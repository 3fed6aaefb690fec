"""Near duplicates among documents, from bottom-k sketches of one hash function.

A document's set is its distinct word shingles.  Its sketch keeps the k
smallest hashes.  Inverted lists hold runs of neighbouring retained values:
two sets that share 80 % of their union share such a run (always if both fit
in the sketch, else with a chance of missing below one in a million).  Pairs
from the lists are filtered by how many buckets of the union's sketch agree,
and confirmed on full sets.

Copies with equal sets stand behind one of them.  Each list first links its
members to its smallest document.  Members that are still in different
components are then compared with each other, if they have one of their rarest
shingles in common.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from readmit.llm.components import connected_components
from readmit.llm.words import mix, shingle_hashes, text_slices, word_hashes
from readmit.session import materialize

SKETCH_SIZE = 64
LIKENESS = 80  # per cent of the union that linked sets share
LONG_RUN, SHORT_RUN, SMALL_SET = 4, 2, 15  # sets of at most 15 shingles may share only runs of two
BUCKETS, UNLIKE_BUCKETS = 256, 56  # at 80 % likeness 26 buckets differ on average, with a deviation of 5
BROADCAST_IDS = 2_000_000
COUNTERS = 1 << 20  # counters of shingle frequencies, 8 MB for each task at every size of input


def shingle_sets(texts: pa.Array, shingle_words: int):
    """Each text's sorted distinct shingle hashes; empty without words."""
    for _, raw, at in text_slices(texts):
        words, first, _ = word_hashes(raw, at)
        hashes, to = shingle_hashes(words, first, shingle_words)
        yield from (np.unique(hashes[i:j]) for i, j in zip(to[:-1], to[1:]))


def _run_keys(s: np.ndarray) -> np.ndarray:
    low = s[:SKETCH_SIZE]
    keys = [np.zeros(0, np.uint64)]
    for run in (LONG_RUN, SHORT_RUN) if len(s) <= SMALL_SET else (LONG_RUN,):
        if len(low) >= run:
            key = np.full(len(low) - run + 1, run, np.uint64)
            for i in range(run):
                key = mix(key + low[i : len(low) - run + 1 + i])
            keys.append(key)
    return np.concatenate(keys)


def _bucket_bits(s: np.ndarray) -> np.ndarray:
    """One bit of the least hash in each of 256 buckets."""
    bits = np.zeros(BUCKETS, np.uint8)
    bucket, first = np.unique((s & np.uint64(BUCKETS - 1)).astype(np.uint8), return_index=True)
    bits[bucket] = (s[first] >> np.uint64(8)).astype(np.uint8) & 1
    return np.packbits(bits).view(np.int64)


def _sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sketched(batches):
        for batch in batches:
            rows = []
            for s in shingle_sets(batch["text"], shingle_words):
                total = np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).view(np.int64)
                rows.append((len(s), *total.tolist(), _run_keys(s).view(np.int64), *_bucket_bits(s).tolist()))
            columns = zip(*rows) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types))], ["doc_id", *names])

    names = ["n", "set_a", "set_b", "keys", "b0", "b1", "b2", "b3"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), *[pa.int64()] * 4]
    return docs.mapInArrow(sketched, "doc_id long, n long, set_a long, set_b long, keys array<long>, b0 long, b1 long, b2 long, b3 long")


def _maybe_alike(x: str, y: str):
    unlike = " + ".join(f"bit_count({x}.b{i} ^ {y}.b{i})" for i in range(4))
    return F.expr(f"100 * least({x}.n, {y}.n) >= {LIKENESS} * greatest({x}.n, {y}.n) and {unlike} <= {UNLIKE_BUCKETS}")


def _only_with(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents with one of the distinct ids; the ids are broadcast if they are few."""
    ids = materialize(ids, "compared-documents")
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")


def _shingle_counts(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """In how many documents the shingles of each counter occur; a shingle's lowest bits choose its counter."""

    def counted(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for s in shingle_sets(batch["text"], shingle_words):
                np.add.at(total, s & np.uint64(COUNTERS - 1), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "documents"])

    sums = docs.mapInArrow(counted, "counter long, documents long").groupBy("counter").agg(F.sum("documents").alias("documents")).toArrow()
    out = np.zeros(COUNTERS, np.int64)
    out[sums["counter"].to_numpy()] = sums["documents"].to_numpy()
    return out


def _rare_shingles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """The rarest fifth of each document's set, as far as other documents may have it too: doc_id, shingle, place.

    All sets are put in one order, shingles with low counters first; ``place``
    counts from 1.  Two sets that share 80 % of their union have a common
    shingle there, whatever the order is.
    """
    counts = _shingle_counts(docs, shingle_words)

    def listed(batches):
        for batch in batches:
            for i, s in zip(batch["doc_id"].to_pylist(), shingle_sets(batch["text"], shingle_words)):
                documents = counts[s & np.uint64(COUNTERS - 1)]
                first = np.lexsort((s, documents))[: len(s) * (100 - LIKENESS) // 100 + 1]
                place = np.flatnonzero(documents[first] > 1)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(place), i)), pa.array(s[first[place]].view(np.int64)), pa.array(place + 1)], ["doc_id", "shingle", "place"])

    return docs.mapInArrow(listed, "doc_id long, shingle long, place long").distinct()


def _confirm(docs: DataFrame, pairs: DataFrame, shingle_words: int) -> DataFrame:
    """Pairs (a, b) whose full sets share at least 80 % of their union."""

    def sets(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([s.tobytes() for s in shingle_sets(batch["text"], shingle_words)], pa.binary())], ["doc_id", "s"])

    def compared(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= LIKENESS * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    found = materialize(_only_with(docs, ids).mapInArrow(sets, "doc_id long, s binary"), "shingle-sets")
    return materialize(
        pairs.join(found.select(F.col("doc_id").alias("a"), F.col("s").alias("x")), "a")
        .join(found.select(F.col("doc_id").alias("b"), F.col("s").alias("y")), "b")
        .select("a", "b", "x", "y").mapInArrow(compared, "a long, b long"), "confirmed-links")


def find_near_duplicates(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Group documents whose shingle sets share at least 80 % of their union, directly or through others.

    Returns one row per document: doc_id, n_shingles, component_id (the
    smallest doc_id of the group) and kept (doc_id = component_id).  Words end
    at white space; A-Z count as a-z.  A text with fewer words than a shingle
    is one shingle; null, empty and blank texts have none and are alone in
    their group.  Of rows that repeat a doc_id with different texts, each
    keeps its own size and all get the group of the smallest one found.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    marks = materialize(_sketches(docs, shingle_words), "sketches")
    same = ["n", "set_a", "set_b"]
    firsts = materialize(marks.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("first")), "distinct-sets")
    chosen = materialize(marks.join(firsts.withColumn("doc_id", F.col("first")), ["doc_id", *same], "left_semi").drop("set_a", "set_b").dropDuplicates(["doc_id"]), "distinct-sketches")
    bits = chosen.drop("keys")

    listed = chosen.select("doc_id", F.explode("keys").alias("key"))
    lists = materialize(
        listed.groupBy("key").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head < last").drop("last"), "shared-lists")
    listed = materialize(listed.join(lists, "key").join(bits, "doc_id"), "listed-documents")

    heads = bits.select(*(F.col(c).alias(c if c != "doc_id" else "head") for c in bits.columns))
    near_head = (
        listed.where("head != doc_id").drop("key").distinct().alias("x").join(heads.alias("y"), "head")
        .where(_maybe_alike("x", "y")).select(F.col("head").alias("a"), F.col("doc_id").alias("b")))
    links = _confirm(docs, materialize(near_head, "pairs-with-heads"), shingle_words)

    groups = materialize(connected_components(links), "first-components")
    listed = listed.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    listed = materialize(listed, "grouped-documents")
    several = [F.min("component").alias("least"), F.max("component").alias("most")]
    open_lists = listed.groupBy("key").agg(*several).where("least < most").select("key")
    left = materialize(listed.join(open_lists, "key", "left_semi").drop("key", "head").distinct(), "open-documents")
    # In a large group of loose copies few documents have rare shingles in common, so few pairs are left to compare.
    rare = materialize(_rare_shingles(_only_with(docs, left.select("doc_id")), shingle_words).join(left, "doc_id"), "rare-shingles")
    step = F.floor(F.log("n") / np.log(100 / LIKENESS))  # sets of like sizes are in the same size class or in neighbouring ones
    rare = rare.join(rare.groupBy("shingle").agg(*several).where("least < most").select("shingle"), "shingle", "left_semi").withColumn("size", step)
    rare = materialize(rare, "open-shingles")
    right = rare.withColumn("size", F.explode(F.array(F.col("size"), F.col("size") - 1)))
    common = "(1 + least(x.n - x.place, y.n - y.place))"  # at most, if this is the first common shingle
    across = (
        rare.alias("x").join(right.alias("y"), ["shingle", "size"])
        .where("x.component != y.component and (x.n < y.n or x.n = y.n and x.doc_id < y.doc_id)")
        .where(f"100 * {common} >= {LIKENESS} * (x.n + y.n - {common})").where(_maybe_alike("x", "y"))
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct())
    links = links.union(_confirm(docs, materialize(across, "pairs-across"), shingle_words))

    groups = materialize(connected_components(links), "components")
    firsts = materialize(
        firsts.join(groups.withColumnRenamed("node", "first"), "first", "left").select(*same, F.coalesce("component", "first").alias("component_id")), "set-components")
    component = F.coalesce("component_id", "doc_id")
    return marks.select("doc_id", *same).join(firsts, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
