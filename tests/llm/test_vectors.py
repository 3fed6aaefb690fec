"""Vector operators on small made-up tables, against plain numpy versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from readmit.llm import hard_negatives, near_vectors

VECTORS = "vec_id long, label int, embedding array<float>, n_links string, part string"  # the last two clash with results
random = np.random.default_rng(3)


def made_up_rows(size=12, count=240):
    """Random directions, close and exact copies, one large cluster, ties, and rows that take no part."""
    base = random.normal(size=(count, size))
    base[60:130] = base[60] + random.normal(size=(70, size)) * 0.05
    base[130:150] = base[130]
    base[150:170] = base[:20] * 3 + random.normal(size=(20, size)) * 0.1
    rows = [(i, int(i % 3 if i < 60 or i > 170 else 1), [float(np.float32(x)) for x in v]) for i, v in enumerate(base / 4)]
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [0.0] * size, [None] * size, [inf] * size, [nan] + [1.0] * (size - 1), [1.0], rows[7][2]]
    rows += [(count + i, 1, v) for i, v in enumerate(odd)] + [(count + len(odd), None, rows[8][2])]
    return rows + rows[5:9]  # repeated rows


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], VECTORS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], VECTORS)


def padded(vector, size):
    return np.array(vector + [0.0] * (size - len(vector)))


def usable(rows):
    whole = lambda v: v is not None and all(x is not None and np.isfinite(x) for x in v)
    return {i: (label, padded(v, 12)) for i, label, v in rows if label is not None and whole(v)}


@pytest.mark.parametrize("tile_rows", [4096, 40])
def test_near_vectors_equal_brute_force(vectors, rows, tile_rows):
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.find_near_vectors(vectors, 0.98, tile_rows).collect()}
    good = {i: (label, v / np.linalg.norm(v)) for i, (label, v) in usable(rows).items() if v.any()}
    links = {i: [j for j in good if j != i and good[i][0] == good[j][0] and good[i][1] @ good[j][1] >= 0.98] for i in good}
    component = {i: i for i, _, _ in rows}
    changed = True
    while changed:
        changed = False
        for i in links:
            least = min([component[i]] + [component[j] for j in links[i]])
            changed, component[i] = changed or least < component[i], least
    assert found == {i: (len(links.get(i, [])), component[i], component[i] == i) for i in component}
    assert max(n for n, _, _ in found.values()) > 60


def test_near_vectors_of_tiny_tables(spark, vectors, empty):
    assert near_vectors.find_near_vectors(empty).count() == 0
    one = near_vectors.find_near_vectors(vectors.where("vec_id = 1")).collect()
    assert [tuple(r) for r in one] == [(1, 0, 1, True)]
    nameless = spark.createDataFrame([(None, 1, [1.0], "", "")], VECTORS)
    assert [tuple(r) for r in near_vectors.find_near_vectors(nameless).collect()] == [(None, 0, None, False)]


def test_cover_tree_bounds_hold():
    values = np.floor(random.normal(size=(300, 6)) * 50)
    values[100:140] = values[100]
    tree = hard_negatives.build_cover_tree(values)
    extra = np.sqrt((values**2).sum(1).max() - (values**2).sum(1))
    points = np.column_stack((values, extra))

    def below(node):
        kids = range(tree["first"][node], tree["first"][node] + tree["children"][node])
        rows = [tree["centre"][node]] if not kids else [r for k in kids for r in below(k)]
        centre = points[tree["centre"][node]]
        assert np.linalg.norm(points[rows] - centre, axis=1).max() <= tree["radius"][node] + 1e-9
        for k in kids:
            assert tree["radius"][k] <= tree["radius"][node] / 2
        return rows

    assert sorted(below(0)) == list(range(300))


def test_hard_negatives_equal_brute_force(vectors, rows, empty):
    got = hard_negatives.mine_hard_negatives(vectors, F.expr("vec_id % 10 = 0"), positives=4, negatives=3)
    whole = {i: (label, np.floor(v * 256).astype(int)) for i, (label, v) in usable(rows).items()}
    want = set()
    for a in (i for i in whole if i % 10 == 0):
        label, anchor = whole[a]
        ranked = sorted((-int(v @ anchor), i, kind) for i, (kind, v) in whole.items() if i != a)
        for score, positive in [(-s, i) for s, i, kind in ranked if kind == label][:4]:
            close = [(-s, i) for s, i, kind in ranked if kind != label and 80 * score <= -100 * s <= 100 * score][:3]
            want |= {(a, positive, n, i, score, s) for n, (s, i) in enumerate(close, 1)}
    found = [tuple(r) for r in got.collect()]
    assert set(found) == want and len(found) == len(want) > 50
    assert hard_negatives.mine_hard_negatives(empty, F.expr("vec_id % 10 = 0")).count() == 0
