"""A Merkle manifest of a document table: one root digest per table, one short proof per row.

Each language has a tree over its documents in the order of their ids.  A
document's place is found without sorting: ids are bits of 64-bit words, and a
directory of running bit counts tells how many ids precede a word.  Leaves then
go by place into segments of 4096 slots, and one task turns a segment's slots
into its top node, four levels at once.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from readmit.session import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 8
SEGMENT = FANOUT**4
_DIRECTORY_BITS = 15  # a directory node counts the ids below at most 2**15 smaller ones


def _digest(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(fields: list[Column]) -> Column:
    """Digest of a row: each value with its length in bytes in front, null as a dash."""
    value = lambda c: F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
    return F.sha2(F.concat(*(value(c.cast("string")) for c in fields)), 256)


def _merged(digest: str) -> Column:
    """The digest of rows that share an id: their own if all are equal, else one of the sums over all."""
    part = lambda i: F.sum(F.conv(F.substring(digest, 1 + 15 * i, 15), 16, 10).cast("decimal(38,0)")).cast("string")
    return F.when(F.min(digest) == F.max(digest), F.min(digest)).otherwise(F.sha2(F.concat_ws(",", *(part(i) for i in range(4))), 256))


def _preceding(nodes: DataFrame, depth: int = 3) -> DataFrame:
    """Add to nodes (tree, place, n) how many ids of the tree lie before each, by counts over ever wider ranges."""
    before = lambda *keys: F.coalesce(F.sum("n").over(Window.partitionBy(*keys).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    if not depth:
        return nodes.withColumn("before", before("tree"))
    nodes = nodes.withColumn("wide", F.shiftright("place", _DIRECTORY_BITS))
    wider = _preceding(nodes.groupBy("tree", F.col("wide").alias("place")).agg(F.sum("n").alias("n")), depth - 1)
    wider = wider.select("tree", F.col("place").alias("wide"), F.col("before").alias("earlier"))
    return nodes.withColumn("before", before("tree", "wide")).join(wider, ["tree", "wide"]).withColumn("before", F.col("before") + F.col("earlier")).drop("wide", "earlier")


def number_leaves(leaves: DataFrame) -> DataFrame:
    """Add slot, the rank of doc_id within its tree, and total, the tree's number of leaves; ids are unique in a tree."""
    place = F.coalesce("doc_id", F.lit(-(2**63)))  # a missing id comes first
    leaves = leaves.withColumns({"place": F.shiftright(place, 6), "bit": place.bitwiseAND(F.lit(63)).cast("int")})
    words = materialize(leaves.groupBy("tree", "place").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("ids")), "id-bitmaps")
    counted = words.withColumn("n", F.bit_count("ids").cast("long"))
    totals = counted.groupBy("tree").agg(F.sum("n").alias("total"))
    slot = F.col("before") + F.expr("bit_count(ids & ~shiftleft(-1L, bit))")
    return leaves.join(_preceding(counted), ["tree", "place"]).join(totals, "tree").withColumn("slot", slot).drop("place", "bit", "ids", "n", "before")


def _levels(digests: list[str], total: int) -> list[list[str]]:
    """The nodes of a segment level by level, up to its top; ``total`` counts the tree's nodes on the first level."""
    levels = [digests]
    while total > 1 and len(levels) < 5:
        below = levels[-1]
        levels.append([_digest(below[i : i + FANOUT]) for i in range(0, len(below), FANOUT)])
        total = -(-total // FANOUT)
    return levels


def _siblings(levels: list[list[str]], at: int) -> list[str]:
    """What lies left and right of a node's ancestors in their runs, level by level."""
    sides = []
    for nodes in levels[:-1]:
        run = at - at % FANOUT
        sides += ["".join(nodes[run:at]), "".join(nodes[at + 1 : run + FANOUT])]
        at //= FANOUT
    return sides


def _segment(rows: pa.Table) -> tuple[list[int], list[list[str]]]:
    """A segment's slots, counted from its first, and its levels."""
    slots = [s % SEGMENT for s in rows["slot"].to_pylist()]
    digests = [""] * len(slots)
    for slot, digest in zip(slots, rows["digest"].to_pylist()):
        digests[slot] = digest
    return slots, _levels(digests, rows["total"][0].as_py())


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """Nodes (tree, slot, total, digest) of every fourth level, from the leaves to one top node per tree."""

    def top(key, rows):
        _, levels = _segment(rows)
        total = -(-rows["total"][0].as_py() // SEGMENT)
        return pa.table({"tree": [key[0].as_py()], "slot": [key[1].as_py()], "total": [total], "digest": [levels[-1][0]]})

    most = leaves.agg(F.max("total")).first()[0] or 0
    rounds = [leaves]
    while most > 1 or len(rounds) == 1:
        segments = rounds[-1].select("tree", "slot", "total", "digest").groupBy("tree", F.expr("slot div 4096").alias("segment"))
        rounds.append(materialize(segments.applyInArrow(top, "tree string, slot long, total long, digest string"), "segment-tops"))
        most = -(-most // SEGMENT)
    return rounds


def _descend(nodes: DataFrame, above: DataFrame, prove, schema: str) -> DataFrame:
    """Call ``prove(tree, rows, slots, levels, sides above)`` for each segment of nodes."""

    def segment(key, rows, top):
        return prove(key[0].as_py(), rows, *_segment(rows), top["sides"][0].as_py())

    segments = nodes.withColumn("segment", F.expr("slot div 4096")).groupBy("tree", "segment")
    return segments.cogroup(above.groupBy("tree", "slot")).applyInArrow(segment, schema)


def _sides_below(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Carry the sides (tree, slot, sides) of the last round's nodes down to those of the first."""

    def sides(tree, rows, slots, levels, upper):
        found = [_siblings(levels, s) + upper for s in slots]
        return pa.table({"tree": [tree] * len(slots), "slot": rows["slot"], "sides": pa.array(found, pa.list_(pa.string()))})

    for nodes in reversed(rounds[:-1]):
        above = _descend(nodes, above, sides, "tree string, slot long, sides array<string>")
    return above


def build_manifest(docs: DataFrame, received: dict[str, Column] | None = None) -> DataFrame:
    """Digest every document into one root and check received copies against it.

    ``received`` maps columns to the values that a copy of the table has there;
    without it the copy is the table itself.  Returns one row per document:
    doc_id, leaf, subroot (of its language), root, proof_sha256 (digest of the
    siblings on the way to the root), folded_root (computed from the received
    row and these siblings) and verified (whether that is the root).

    Nulls in any column have a digest of their own; a null language comes first
    and so does a null id.  Rows that share language and id are one leaf, which
    changes with any of them.  An empty table gives no rows; other columns are
    ignored.  The languages' top nodes are ranked in one task.
    """
    fields = {name: F.col(name) for name in FIELDS}
    copies = [row_digest(list(f.values())) for f in (fields, {**fields, **(received or {})})]
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), tree.alias("tree"), copies[0].alias("digest"), copies[1].alias("received"))
    leaves = materialize(rows.groupBy("tree", "doc_id").agg(_merged("digest").alias("digest"), _merged("received").alias("received")), "manifest-leaves")
    rounds = _climb(materialize(number_leaves(leaves), "manifest-slots"))

    languages = rounds[-1].select(F.col("tree").alias("language"), "digest", F.lit("").alias("tree"))
    everything = Window.partitionBy("tree")
    languages = materialize(languages.withColumns({
        "slot": F.row_number().over(everything.orderBy("language")).cast("long") - 1, "total": F.count("*").over(everything)}), "subroots")
    upper = _climb(languages)
    root = upper[-1].select("tree", "slot", F.expr("cast(array() as array<string>)").alias("sides"))
    tops = _sides_below(upper, root).join(languages, ["tree", "slot"]).select(F.col("language").alias("tree"), F.lit(0).cast("long").alias("slot"), "sides")

    def prove(tree, rows, slots, levels, upper):
        proofs, folded = [], []
        for slot, node in zip(slots, rows["received"].to_pylist()):
            sides = _siblings(levels, slot) + upper
            proofs.append(_digest(sides))
            for left, right in zip(sides[::2], sides[1::2]):
                node = _digest((left, node, right))
            folded.append(node)
        return pa.table({"tree": [tree] * len(slots), "doc_id": rows["doc_id"], "leaf": rows["digest"], "proof_sha256": proofs, "folded_root": folded})

    proved = _descend(rounds[0], _sides_below(rounds[1:], materialize(tops, "subroot-siblings")), prove,
                      "tree string, doc_id long, leaf string, proof_sha256 string, folded_root string")
    top = upper[-1].first()
    subroots = languages.select(F.col("language").alias("tree"), F.col("digest").alias("subroot"), F.lit(top and top["digest"]).cast("string").alias("root"))
    return proved.join(subroots, "tree").select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
