"""Exact neighbour search over many small cells, against all distances."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from readmit.model.neighbours import into_cells, near_vectors

random = np.random.default_rng(4)


def made_up_vectors(spark, count):
    points = np.column_stack((random.integers(0, 3, (count, 3)), random.integers(1, 90, count) / 2))
    points[:3] = [[0, 0, 0, 900], [2, 2, 2, -400], [0, 0, 50, 10]]  # far from all others
    points = np.unique(points, axis=0)
    copies = random.choice([1, 1, 1, 2, 9], len(points))
    rows = [(int(7 * i), int(n), [float(x) for x in p]) for i, (n, p) in enumerate(zip(copies, points))]
    return spark.createDataFrame(rows, "vkey long, mult long, features array<double>").repartition(3), points, copies


@pytest.mark.parametrize("cell_rows", [20, 5000])
def test_candidates_hold_the_nearest_rows(spark, cell_rows):
    vectors, points, copies = made_up_vectors(spark, 900)
    found = {}
    for r in near_vectors(vectors, 4, 5, cell_rows).collect():
        found.setdefault(r.x // 7, []).append((r.distance, r.y // 7, r.copies))
    distances = ((points[:, None] - points) ** 2).sum(-1)
    nearest = lambda rows: [(d, y) for d, y, n in sorted(rows) for _ in range(n)][:5]
    for x, row in enumerate(distances):
        assert nearest(found[x]) == nearest([(d, y, copies[y] - (x == y)) for y, d in enumerate(row)])


def test_comparisons_per_vector_do_not_follow_the_table(spark):
    # Cells of 50 vectors stand for a table far larger than a cell.
    per_vector = []
    for count in (4000, 32000):
        vectors = spark.range(count).select(
            F.col("id").alias("vkey"), F.lit(1).cast("long").alias("mult"), F.array(F.rand(1) * 90, F.rand(2) * 4, F.rand(3) * 4).alias("features"))
        found = near_vectors(vectors, 3, 5, 50)
        per_vector.append(found.count() / count)
    assert per_vector[1] < 1.5 * per_vector[0]


def test_cells_are_small_and_hold_every_vector(spark):
    vectors, points, _ = made_up_vectors(spark, 900)
    cells, boxes = into_cells(vectors, 4, 20)
    assert cells.count() == len(points) and boxes.agg(F.max("n")).first()[0] <= 20
    assert into_cells(vectors.limit(0), 4)[0].count() == 0


def test_a_common_least_value_does_not_hold_up_splitting(spark):
    # Nine vectors of ten share the least age, the others have ages of their own.
    ages = F.when(F.col("id") % 10 > 0, 91.0).otherwise(101 + F.col("id") / 10)
    vectors = spark.range(400).select(
        F.col("id").alias("vkey"), F.lit(1).cast("long").alias("mult"), F.array(F.col("id") / 100, ages).alias("features"))
    cells, boxes = into_cells(vectors, 2, 50)
    assert cells.count() == 400 and boxes.agg(F.max("n")).first()[0] <= 50
