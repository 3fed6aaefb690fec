"""Hard negatives for contrastive training, found with cover trees.

For an anchor and a similar vector of its own class, hard negatives are the
vectors of other classes whose inner product with the anchor comes close to
that pair's.  Candidates are dealt into blocks, each with a cover tree over
vectors that an extra component brings to one norm, so that a greater inner
product means a smaller distance.  A node's covering radius bounds the products
of everything below it; whole nodes outside an anchor's window are skipped.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from readmit.llm.vectors import matrix, one_row_per_id, padded, with_part, within
from readmit.session import materialize

BLOCK_ROWS = 2048
SEARCH_ROWS = 1024
LARGEST = 2.0**20  # products of vectors with smaller components are exact in doubles
_MOST_BINS = 1024


def build_cover_tree(values: np.ndarray) -> dict[str, np.ndarray]:
    """Nodes from the root down: centre (a row of values), radius, first child and number of children.

    Children lie within half their parent's radius of their centres, which are
    further apart than that.  Every row is the centre of exactly one leaf.
    """
    squares = (values**2).sum(axis=1)
    extra = np.sqrt(squares.max() - squares)
    distance = np.sqrt(np.maximum(squares[:, None] + squares - 2 * values @ values.T, 0) + (extra[:, None] - extra) ** 2)
    np.fill_diagonal(distance, 0)
    members, tree = [np.arange(len(values))], {"centre": [0], "radius": [distance[0].max()], "first": [0], "children": [0]}
    node = 0
    while node < len(members):
        rows, radius = members[node], tree["radius"][node]
        if len(rows) > 1:
            tree["first"][node] = len(members)
            while len(rows):
                away = distance[rows[0], rows]
                # Copies of one vector are leaves side by side.
                near = away <= radius / 2 if radius else np.arange(len(rows)) == 0
                members.append(rows[near])
                for name, value in (("centre", rows[0]), ("radius", away[near].max()), ("first", 0), ("children", 0)):
                    tree[name].append(value)
                rows = rows[~near]
            tree["children"][node] = len(members) - tree["first"][node]
        node += 1
    return {name: np.array(column) for name, column in tree.items()}


def search_cover_tree(tree, values, ids, queries, low, high, count):
    """The ``count`` rows of greatest inner product within [low, high] of every query; smaller ids win ties.

    Returns query numbers, ids and products.  Nodes are visited by falling
    bound; a query leaves a node out when no row below it can enter its result.
    """
    norms, least = np.sqrt((queries**2).sum(axis=1)), low.astype(float)
    found = np.zeros((3, 0))  # query, product, row
    everything = np.arange(len(queries))
    only_row = tree["children"][0] == 0
    heap, pushed = [(0.0, 0, 0, everything, np.full(len(queries), np.inf))], 0
    while heap:
        _, _, node, rows, bound = heapq.heappop(heap)
        rows = rows[bound >= least[rows]]
        if not len(rows):
            continue
        kids = np.array([0]) if only_row else tree["first"][node] + np.arange(tree["children"][node])
        product = queries[rows] @ values[tree["centre"][kids]].T
        leaf = tree["children"][kids] == 0
        inside = np.where(leaf & (product >= least[rows, None]) & (product <= high[rows, None]), product, -np.inf)
        if len(kids) > count:
            inside[inside < np.partition(inside, -count, axis=1)[:, [-count]]] = -np.inf
        at, kid = np.nonzero(inside > -np.inf)
        if len(at):
            found = np.concatenate((found, [rows[at], inside[at, kid], tree["centre"][kids[kid]]]), axis=1)
            found = found[:, np.lexsort((ids[found[2].astype(int)], -found[1], found[0]))]
            query = found[0].astype(int)
            place = np.arange(len(query)) - np.searchsorted(query, query)
            last = place == count - 1
            least[query[last]] = found[1, last]
            found = found[:, place < count]
        for k in np.flatnonzero(~leaf):
            reach = norms[rows] * tree["radius"][kids[k]] * (1 + 1e-12) + 1e-6
            upper = product[:, k] + reach
            go = (upper >= least[rows]) & (product[:, k] - reach <= high[rows])
            if go.any():
                pushed += 1
                heapq.heappush(heap, (-upper[go].max(), pushed, kids[k], rows[go], upper[go]))
    return found[0].astype(int), ids[found[2].astype(int)], found[1]


def _blocks(rows: DataFrame) -> DataFrame:
    """One row per block of a label: its ids, vectors and cover tree."""

    def block(key, table):
        values = matrix(table["embedding"])
        tree = build_cover_tree(values)
        one = lambda column, kind: pa.array([column], pa.list_(kind))
        return pa.table({"label": [key[0].as_py()], "ids": one(table["vec_id"].to_numpy(), pa.int64()), "vectors": one(values.ravel(), pa.float32()),
                         "centre": one(tree["centre"], pa.int32()), "radius": one(tree["radius"], pa.float64()),
                         "first": one(tree["first"], pa.int32()), "children": one(tree["children"], pa.int32())})

    schema = "label long, ids array<long>, vectors array<float>, centre array<int>, radius array<double>, first array<int>, children array<int>"
    parts = with_part(rows, BLOCK_ROWS, "vec_id")
    return materialize(parts.groupBy("label", "part").applyInArrow(block, schema), "cover-trees")


def _search(searches: DataFrame, blocks: DataFrame, same_label: bool, count: int) -> DataFrame:
    """Search all blocks of the same or of the other labels; the best ``count`` of each block are returned."""
    fields = ["anchor_id", "positive_id", "low", "high", "embedding"]
    packed = with_part(searches, SEARCH_ROWS, "anchor_id", "positive_id").groupBy("label", "part").agg(F.collect_list(F.struct(*fields)).alias("searches"))
    if same_label:
        pairs = packed.select("label", "searches").join(blocks, "label")
    else:
        bins = max(1, min(blocks.count(), _MOST_BINS))
        spread = packed.select(F.col("label").alias("own"), "searches", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
        pairs = spread.join(blocks.withColumn("bin", F.expr(f"int(pmod(xxhash64(ids[0]), {bins}))")), "bin").where("own != label").drop("own", "bin")

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                cell = {name: batch[name].slice(i, 1).flatten() for name in batch.schema.names if name != "label"}
                asked = dict(zip(fields, cell.pop("searches").flatten()))
                tree = {name: column.to_numpy() for name, column in cell.items()}
                ids = tree.pop("ids")
                values = tree.pop("vectors").astype(float).reshape(len(ids), -1)
                queries = matrix(asked["embedding"])
                low, high = (asked[name].to_numpy(zero_copy_only=False).astype(float) for name in ("low", "high"))
                query, near, product = search_cover_tree(tree, values, ids, queries, low, high, count)
                yield pa.RecordBatch.from_arrays(
                    [asked["anchor_id"].take(pa.array(query)), asked["positive_id"].take(pa.array(query)), pa.array(near), pa.array(product.astype(np.int64))],
                    ["anchor_id", "positive_id", "vec_id", "score"])

    return pairs.mapInArrow(search, "anchor_id long, positive_id long, vec_id long, score long")


def _first(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, scale: int = 256, low_percent: int = 80, high_percent: int = 100
) -> DataFrame:
    """For every anchor and each of its nearest rows of the same label, the closest rows of other labels.

    ``anchors`` is a condition on the rows of ``vectors`` (vec_id, label,
    embedding).  Components are multiplied by ``scale`` and rounded down;
    scores are integer inner products.  A negative's score lies between
    ``low_percent`` and ``high_percent`` of the positive's.  Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.

    Rows without an id, label or vector, or with components that are null, not
    finite or 2**20 or more after scaling, take no part.  Rows that repeat an id
    count once.  Shorter vectors are read as ending in zeros.  Equal scores go
    by the smaller id.  An empty table gives no rows; other columns are ignored.
    """
    usable = one_row_per_id(vectors).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & within(F.col("embedding"), LARGEST / scale))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("float"))
    rows, _ = padded(materialize(usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), scaled.alias("embedding")), "scaled-vectors"))
    blocks = _blocks(rows)
    asking = rows.where(anchors).withColumnRenamed("vec_id", "anchor_id")
    open_window = asking.withColumns({"positive_id": F.lit(None).cast("long"), "low": F.lit(float("-inf")), "high": F.lit(float("inf"))})
    # An anchor finds itself among its nearest rows, so one more is asked for.
    near = _search(open_window, blocks, True, positives + 1).where("vec_id != anchor_id").drop("positive_id")
    near = materialize(_first(near, ["anchor_id"], positives), "positives")
    share = lambda percent: F.expr(f"({percent} * score - pmod({percent} * score, 100)) div 100")  # rounded down
    windows = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                          (-share(-low_percent)).alias("low"), share(high_percent).alias("high")).where("low <= high")
    found = _search(windows.drop("positive_score").join(asking, "anchor_id"), blocks, False, negatives)
    ranked = _first(found, ["anchor_id", "positive_id"], negatives)
    return ranked.join(windows.select("anchor_id", "positive_id", "positive_score"), ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
