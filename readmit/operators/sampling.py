"""Repeatable sampling and splitting keyed on row identity.

Every decision uses :func:`readmit.functions.keyed_random.keyed_uniform`,
so results do not depend on partitioning, row order or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readmit.functions.keyed_random import keyed_uniform
from readmit.session import materialize


def bernoulli_sample(df: DataFrame, fraction: float = 0.2, seed: int = 7, key: str = "hadm_id") -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.filter(keyed_uniform(seed, F.col(key)) < F.lit(fraction))


def with_split(
    df: DataFrame,
    weights: Sequence[float] = (0.9, 0.1),
    names: Sequence[str] = ("train", "holdout"),
    seed: int = 42,
    key: str = "hadm_id",
    col: str = "split",
) -> DataFrame:
    """Add a split column: side ``i`` when the keyed draw falls in the ``i``-th weight interval.

    Sides are disjoint and cover every row.  Keying on ``subject_id``
    keeps all stays of a patient on one side.
    """
    total = float(sum(weights))
    u = keyed_uniform(seed, F.col(key))
    expr = None
    upper = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        upper += w / total
        expr = F.when(u < upper, F.lit(name)) if expr is None else expr.when(u < upper, F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(col, expr)


ROWS_PER_BUCKET = 1_000_000


def dense_index(df: DataFrame, key: str, buckets: int = 64, seed: int = 0) -> DataFrame:
    """Number rows ``0 .. n-1`` by ``key`` without a single-task window.

    Rows are hashed into ``buckets``; a window numbers rows inside each
    bucket, and each bucket's offset is the running total of the smaller
    buckets' sizes (a table of ``buckets`` rows).  Keys must be distinct.
    Choose ``buckets`` so a bucket fits one task, e.g. ``rows / 1e6``.
    """
    b = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets)).cast("int")
    tagged = df.withColumn("_b", b)
    sizes = tagged.groupBy("_b").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_b", (F.sum("_size").over(Window.orderBy("_b")) - F.col("_size")).alias("_offset")
    )
    numbered = tagged.withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy(key)))
    return (
        numbered.join(F.broadcast(offsets), "_b")
        .withColumn("position", (F.col("_offset") + F.col("_rn") - F.lit(1)).cast("long"))
        .drop("_b", "_rn", "_offset")
    )


def sample_with_replacement(
    spark: SparkSession, pool: DataFrame, n: int = 100, seed: int = 11, key: str = "hadm_id"
) -> DataFrame:
    """Draw ``n`` keys uniformly and independently, with replacement, from the distinct keys of ``pool``.

    Draw ``i`` picks position ``floor(u(seed, i) * N)`` in a dense numbering
    of the pool and joins on it; the draws are a distributed ``range``, so
    ``n`` may be large.
    """
    distinct = materialize(pool.select(key).filter(F.col(key).isNotNull()).distinct(), "pool")
    size = distinct.count()
    if size == 0:
        return spark.createDataFrame([], f"draw int, {key} long")
    indexed = dense_index(distinct, key, buckets=max(1, -(-size // ROWS_PER_BUCKET)))
    draws = spark.range(1, n + 1).withColumnRenamed("id", "draw")
    draws = draws.withColumn("position", F.floor(keyed_uniform(seed, F.col("draw")) * F.lit(float(size))).cast("long"))
    return draws.join(indexed, "position").select(F.col("draw").cast("int"), key)
