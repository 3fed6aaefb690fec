"""Exact nearest neighbours of feature vectors, searched cell by cell.

Vectors are cut into cells of a few hundred to a few thousand: a crowded cell is
split along its widest feature until none is.  A vector's nearest neighbours
within its own cell bound the distance of its true ones, so it has to be compared
with the vectors of those cells only whose bounding box comes that close.  As data
gets denser distances shrink and cells do too, so the number of comparisons per
vector stays about the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readmit.session import materialize

CELL_ROWS = 1024
_SPLIT = 8  # parts into which a crowded cell is cut
_SLABS = 256
_FOUND = "cell long, x long, y long, copies long, distance double, features array<double>, reach double"


def _boxes(cells: DataFrame, size: int) -> DataFrame:
    """Every cell's number of vectors and its least and greatest value of each feature."""
    edge = lambda f: F.array(*(f(F.col("features")[i]) for i in range(size)))
    return cells.groupBy("cell").agg(F.count("*").alias("n"), edge(F.min).alias("low"), edge(F.max).alias("high"))


def into_cells(vectors: DataFrame, size: int, cell_rows: int = CELL_ROWS) -> tuple[DataFrame, DataFrame]:
    """Give distinct vectors of ``size`` features a column cell; returns them and the cells' boxes."""
    cells = vectors.withColumn("cell", F.lit(0).cast("long"))
    while True:
        boxes = materialize(_boxes(cells, size), "cells")
        crowded = boxes.where(F.col("n") > cell_rows)
        if crowded.isEmpty():
            return cells, boxes
        width = F.zip_with("high", "low", lambda high, low: high - low)
        along = crowded.withColumn("along", F.array_position(width, F.array_max(width)).cast("int") - 1).select(
            "cell", "along", F.get("low", F.col("along")).alias("least"), F.get("high", F.col("along")).alias("most"),
            # Cells only a little too large are cut into two or four parts.
            F.when(F.col("n") <= 2 * cell_rows, 4).when(F.col("n") <= 4 * cell_rows, 2).otherwise(1).alias("step"))
        # Both small tables are stored, so that Spark knows their size when it joins them.
        along = materialize(along, "crowded-cells")
        value = F.get("features", F.col("along"))
        shares = [i / _SPLIT for i in range(1, _SPLIT)]
        edges = materialize(cells.join(along, "cell").groupBy(along.columns).agg(
            F.percentile_approx(value, shares).alias("edges"), F.min(F.when(value > F.col("least"), value)).alias("second")), "cell-edges")
        inner = F.filter("edges", lambda e, i: (e > F.col("least")) & ((i + 1) % F.col("step") == 0))
        # Where most vectors share the least value, they are set apart from all others at once.
        edges = edges.select("cell", "along", F.when(F.size(inner) > 0, inner).otherwise(F.array("second")).alias("edges"))
        part = F.size(F.filter("edges", lambda e: e <= value))
        # Hashed names stay within a long however often a cell is split.
        split = cells.join(edges, "cell", "left").withColumn("cell", F.when(F.col("along").isNotNull(), F.xxhash64("cell", part)).otherwise(F.col("cell")))
        cells = materialize(split.drop("along", "edges"), "split-cells")


def _closest(points: np.ndarray, others: np.ndarray, limit: np.ndarray, count: int, skip_self: bool) -> tuple[np.ndarray, ...]:
    """For each point the ``count`` nearest of the others within ``limit``; of equal distances the earlier row wins."""
    parts = []
    for at in range(0, len(points), 512):
        some = points[at : at + 512]
        distance = np.zeros((len(some), len(others)))
        for i in range(points.shape[1]):
            distance += (some[:, [i]] - others[:, i]) ** 2
        if skip_self:
            distance[np.arange(len(some)), at + np.arange(len(some))] = np.inf
        most = np.minimum(limit[at : at + 512, None], np.finfo(float).max)
        if len(others) > count:
            most = np.minimum(most, np.partition(distance, count - 1, axis=1)[:, [count - 1]])
        i, j = np.nonzero(distance <= most)
        near = distance[i, j]
        order = np.lexsort((j, near, i))
        i, j, near = i[order], j[order], near[order]
        first = np.arange(len(i)) - np.searchsorted(i, i) < count
        parts.append((i[first] + at, j[first], near[first]))
    return tuple(np.concatenate(p) for p in zip(*parts))


def _columns(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, copies and features of vectors, in the order of their keys."""
    rows = rows.sort_by("vkey")
    features = rows["features"].combine_chunks()
    return rows["vkey"].to_numpy(), rows["mult"].to_numpy(), features.flatten().to_numpy().reshape(len(rows), -1)


def _found(cell: int, x, y, copies, distance, features, reach) -> pa.Table:
    flat = pa.array(features.ravel())
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, features.size + 1, features.shape[1]), pa.int32()), flat)
    return pa.table({"cell": np.full(len(x), cell), "x": x, "y": y, "copies": copies, "distance": distance, "features": lists, "reach": reach})


def near_vectors(vectors: DataFrame, size: int, count: int, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Candidates that hold the ``count`` nearest rows of every vector.

    ``vectors`` holds distinct features, mult (rows that have them) and vkey.
    Returns x, y, copies, distance (squared) and y's features; a vector's own
    further copies come as a row with y = x.
    """
    cells, boxes = into_cells(vectors.select("vkey", "mult", "features"), size, cell_rows)

    def within_cell(key, rows):
        keys, copies, points = _columns(rows)
        i, j, distance = _closest(points, points, np.full(len(keys), np.inf), count, True)
        # A vector has seen enough rows where the copies of its neighbours, its own included, add up.
        total = np.cumsum(copies[j])
        start = np.searchsorted(i, i)
        seen = total - total[start] + copies[j[start]] + copies[i] - 1
        reach = np.where(copies > count, 0.0, np.inf)
        np.minimum.at(reach, i[seen >= count], distance[seen >= count])
        every = np.arange(len(keys))
        i, j = np.concatenate((every, i)), np.concatenate((every, j))
        distance = np.concatenate((np.zeros(len(keys)), distance))
        return _found(key[0].as_py(), keys[i], keys[j], copies[j] - (i == j), distance, points[j], reach[i])

    own = materialize(cells.groupBy("cell").applyInArrow(within_cell, _FOUND), "neighbours-in-cell")
    reach = own.where("x = y").select(F.col("x").alias("vkey"), "reach")
    boxes = boxes.join(own.groupBy("cell").agg(F.max("reach").alias("reach")), "cell")

    # Cells meet through slabs of the feature that is widest over all vectors; their boxes then decide.
    whole = boxes.agg(*(f(F.col(c)[i]) for i in range(size) for f, c in ((F.min, "low"), (F.max, "high")))).first()
    widest = max(range(size), key=lambda i: (whole[2 * i + 1] or 0) - (whole[2 * i] or 0))
    least, width = whole[2 * widest] or 0.0, ((whole[2 * widest + 1] or 0.0) - (whole[2 * widest] or 0.0)) / _SLABS or 1.0
    slab = lambda c: F.floor(F.greatest(F.lit(0.0), F.least(F.lit(float(_SLABS)), (c - least) / width))).cast("int")
    far = F.sqrt("reach")
    asking = boxes.select(
        F.col("cell").alias("asking"), F.col("low").alias("asking_low"), F.col("high").alias("asking_high"), "reach",
        F.explode(F.sequence(slab(F.col("low")[widest] - far), slab(F.col("high")[widest] + far))).alias("slab"))
    asked = boxes.select("cell", "low", "high", F.explode(F.sequence(slab(F.col("low")[widest]), slab(F.col("high")[widest]))).alias("slab"))
    gaps = [F.greatest(F.col("low")[i] - F.col("asking_high")[i], F.col("asking_low")[i] - F.col("high")[i], F.lit(0.0)) for i in range(size)]
    near = sum((g * g for g in gaps[1:]), gaps[0] * gaps[0]) <= F.col("reach")
    pairs = materialize(asking.join(asked, "slab").where((F.col("cell") != F.col("asking")) & near).select("asking", "cell").distinct(), "near-cells")

    def across_cells(key, rows):
        asking = pc.is_valid(rows["reach"])
        keys, copies, points = _columns(rows.filter(pc.invert(asking)))
        rows = rows.filter(asking).sort_by("vkey")
        own_keys, _, own_points = _columns(rows)
        reach = rows["reach"].to_numpy()
        gap = np.maximum(np.maximum(points.min(axis=0) - own_points, own_points - points.max(axis=0)), 0)
        close = np.flatnonzero((gap**2).sum(axis=1) <= reach * (1 + 1e-12))
        if not len(close):
            return _found(0, *(np.zeros(0, t) for t in (int, int, int, float)), points[:0], np.zeros(0))
        i, j, distance = _closest(own_points[close], points, reach[close], count, False)
        return _found(key[0].as_py(), own_keys[close[i]], keys[j], copies[j], distance, points[j], reach[close[i]])

    asks = cells.join(reach, "vkey").withColumnRenamed("cell", "asking").join(pairs, "asking").select("asking", "cell", "vkey", "mult", "features", "reach")
    answers = cells.join(pairs, "cell").select("asking", "cell", "vkey", "mult", "features", F.lit(None).cast("double"))
    others = asks.union(answers).groupBy("asking", "cell").applyInArrow(across_cells, _FOUND)
    return own.union(others).select("x", "y", "copies", "distance", "features")
