"""Near duplicates among embeddings, by tiles ordered along principal components.

Vectors of one label are put in order by their first two principal components
and cut into tiles; two tiles meet only if their ranges come close enough.
Within a pair of tiles the products of the leading components are summed first.
What the remaining ones can add is bounded by the norms of both remainders, so
most pairs are given up before their cosine is known.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window, functions as F

from readmit.llm.components import connected_components
from readmit.llm.vectors import matrix, one_row_per_id, padded, within
from readmit.session import materialize

TILE_ROWS = 4096
_STEPS = (8, 16, 32)  # leading components after which pairs are given up
_BLOCK = 1024
_SLACK = 1e-9  # far above rounding errors of the bounds
_SLAB, _BIN = 0.1, 0.01  # widths of the ranges that order vectors along the first and second component


def _units(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / largest
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _leading_axes(rows: DataFrame, length: int) -> np.ndarray:
    """The first principal components of all rows, as columns."""
    count = min(length, _STEPS[-1])
    if len(rows.take(2)) < 2:
        return np.eye(length, count)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    units = rows.select(array_to_vector(F.transform("embedding", lambda x: x / norm)).alias("unit")).where(norm.between(1e-100, 1e100))
    return PCA(k=count, inputCol="unit", outputCol="leading").fit(units).pc.toArray()


def linked_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of unit vectors whose cosine reaches ``threshold``."""
    steps = [s for s in _STEPS if s < axes.shape[1]] + [axes.shape[1]]
    lead = [side @ axes for side in (left, right)]
    rest = [[np.sqrt(np.maximum(1 - (side[:, :s] ** 2).sum(axis=1), 0)) for s in steps] for side in lead]
    bound = lead[0][:, : steps[0]] @ lead[1][:, : steps[0]].T + np.outer(rest[0][0], rest[1][0])
    i, j = np.nonzero(bound >= threshold - _SLACK)
    if len(i) > bound.size // 20:  # mostly copies: whole products cost less than pair by pair
        return np.nonzero(left @ right.T >= threshold)
    done, total = steps[0], (lead[0][i, : steps[0]] * lead[1][j, : steps[0]]).sum(axis=1)
    for n, step in enumerate(steps[1:], 1):
        total += (lead[0][i, done:step] * lead[1][j, done:step]).sum(axis=1)
        open_ = total + rest[0][n][i] * rest[1][n][j] >= threshold - _SLACK
        i, j, total, done = i[open_], j[open_], total[open_], step
    close = (left[i] * right[j]).sum(axis=1) >= threshold
    return i[close], j[close]


def _unite(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the groups of linked rows; ``root`` names a row of each row's group."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j = i[apart], j[apart]
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root[root] != root).any():
            root = root[root]


def _tiles(rows: DataFrame, tile_rows: int) -> DataFrame:
    """Number the tiles of each label along (slab, bin); a bin that fills more than a tile is dealt out by hash."""
    order = Window.partitionBy("label").orderBy("slab", "bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = rows.groupBy("label", "slab", "bin").agg(F.count("*").alias("n"))
    bins = bins.withColumn("tile", F.floor(F.coalesce(F.sum("n").over(order), F.lit(0)) / tile_rows))
    part = F.expr(f"pmod(xxhash64(vec_id), ceil(n / {tile_rows}))")
    return rows.join(bins, ["label", "slab", "bin"]).withColumn("tile", F.col("tile") + part).drop("n", "slab", "bin")


def find_near_vectors(vectors: DataFrame, threshold: float = 0.98, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Link vectors of equal label whose cosine reaches ``threshold``.

    Returns one row per vec_id: vec_id, n_links (other vectors linked with it),
    component_id (smallest vec_id that links lead to) and kept (whether that is
    its own).  Vectors without id or label, and those that are null, zero or
    hold null or non-finite components, link with nothing.  Rows that repeat an
    id count once; equal vectors are compared once and counted in full.
    Shorter vectors are read as ending in zeros.  An empty table gives no rows;
    other columns are ignored.
    """
    every = materialize(one_row_per_id(vectors), "vectors")
    nonzero = F.exists("embedding", lambda x: x != 0)
    usable = every.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & within(F.col("embedding"), float("inf")) & nonzero)
    usable, length = padded(usable)
    copies = materialize(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")
    axes = _leading_axes(copies, length)

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                along = _units(matrix(batch["embedding"])) @ np.pad(axes, ((0, 0), (0, 2)))[:, :2]
                names = [*batch.schema.names, "x", "y"]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(along[:, 0]), pa.array(along[:, 1])], names)

    kind = copies.schema["embedding"].dataType.simpleString()
    label = copies.schema["label"].dataType.simpleString()
    placed = copies.select("label", "embedding", "vec_id", "copies").mapInArrow(place, f"label {label}, embedding {kind}, vec_id long, copies long, x double, y double")
    placed = placed.withColumns({"slab": F.floor(F.col("x") / _SLAB), "bin": F.floor(F.col("y") / _BIN)})
    tiled = materialize(_tiles(materialize(placed, "placed-vectors"), tile_rows), "tiles")

    box = tiled.groupBy("label", "tile").agg(*(f(c).alias(f"{c}_{f.__name__}") for c in "xy" for f in (F.min, F.max)))
    other = box.select("label", *(F.col(c).alias(f"other_{c}") for c in box.columns[1:]))
    gap = lambda c: F.greatest(F.col(f"{c}_min") - F.col(f"other_{c}_max"), F.col(f"other_{c}_min") - F.col(f"{c}_max"), F.lit(0.0))
    near = gap("x") * gap("x") + gap("y") * gap("y") <= 2 - 2 * threshold + _SLACK
    pairs = materialize(box.join(other, "label").where((F.col("tile") <= F.col("other_tile")) & near).select("label", "tile", "other_tile"), "tile-pairs")
    ends = pairs.select("label", F.explode(F.array_distinct(F.array("tile", "other_tile"))).alias("tile"), F.col("tile").alias("first"), F.col("other_tile").alias("second"))

    def compare(key, table):
        ids, copies, tile = (table[name].to_numpy() for name in ("vec_id", "copies", "tile"))
        units = _units(matrix(table["embedding"]))
        left, right = (np.flatnonzero(tile == k.as_py()) for k in key[1:])
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        same = key[1] == key[2]
        for a in range(0, len(left), _BLOCK):
            for b in range(a if same else 0, len(right), _BLOCK):
                i, j = linked_pairs(units[left[a : a + _BLOCK]], units[right[b : b + _BLOCK]], axes, threshold)
                i, j = left[i + a], right[j + b]
                if same and a == b:
                    once = i < j
                    i, j = i[once], j[once]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                root = _unite(root, i, j)
        linked = links > 0
        return pa.table({"vec_id": ids[linked], "links": links[linked], "near": ids[root[linked]]})

    members = tiled.select("label", "tile", "vec_id", "copies", "embedding").join(ends, ["label", "tile"])
    found = materialize(members.groupBy("label", "first", "second").applyInArrow(compare, "vec_id long, links long, near long"), "near-vectors")
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("near").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = copies.join(counts, "vec_id", "left").join(components, F.col("vec_id") == F.col("node"), "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    members = usable.join(groups, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return every.select("vec_id").join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").cast("long").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"))
