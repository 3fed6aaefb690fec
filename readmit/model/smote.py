"""Class balancing with synthetic minority rows (SMOTE, Chawla et al., JAIR 16, 2002).

For each of the ``majority - minority`` new rows: pick a minority parent
``x`` uniformly, pick ``y`` uniformly among ``x``'s ``k`` nearest other
minority rows (Euclidean distance over the unscaled features), and emit
``x + g * (y - x)`` for one uniform ``g`` shared by all features.  The
categorical codes are then rounded half to even, so a synthetic row always
carries a valid code.

The neighbours are exact.  Identical rows are collapsed first, and each vector
is compared only with the cells of vectors that come close enough (see
:mod:`readmit.model.neighbours`).

All random choices are keyed draws, so the output does not depend on
partitioning.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readmit.functions.keyed_random import keyed_uniform
from readmit.model.features import is_complete
from readmit.model.neighbours import near_vectors
from readmit.session import materialize

K_NEIGHBOURS = 5
ROUNDED_FEATURES = 6  # the categorical codes lead the vector
N_FEATURES = 9
ROWS_PER_BUCKET = 20_000


def _buckets_for(rows: int) -> int:
    return rows // ROWS_PER_BUCKET + 1


def sorted_positions(df: DataFrame, value: str, key: str, buckets: int) -> DataFrame:
    """Add ``_pos``: the 0-based rank of each row by ``(value, key)``, computed bucket-wise.

    Bucket edges are approximate quantiles of ``value`` (``buckets - 1``
    numbers reach the driver), so buckets hold similar row counts.
    """
    error = min(0.001, 0.25 / buckets)  # a quarter of a bucket at most
    edges = df.approxQuantile(value, [i / buckets for i in range(1, buckets)], error) if buckets > 1 else []
    edges = sorted(set(e for e in edges if e is not None and not math.isnan(e)))
    if edges:
        splits = [-math.inf, *edges, math.inf]
        tagged = Bucketizer(splits=splits, inputCol=value, outputCol="_qb", handleInvalid="keep").transform(df)
    else:
        tagged = df.withColumn("_qb", F.lit(0.0))
    sizes = tagged.groupBy("_qb").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_qb", (F.sum("_size").over(Window.orderBy("_qb")) - F.col("_size")).alias("_off"))
    rn = F.row_number().over(Window.partitionBy("_qb").orderBy(value, key))
    return (
        tagged.withColumn("_rn", rn)
        .join(F.broadcast(offsets), "_qb")
        .withColumn("_pos", F.col("_off") + F.col("_rn") - F.lit(1))
        .drop("_qb", "_rn", "_off")
    )


def nearest_neighbours(minority: DataFrame, k: int = K_NEIGHBOURS, key: str = "hadm_id", n_features: int = N_FEATURES) -> DataFrame:
    """Exact ``k`` nearest other rows of every distinct minority vector.

    Returns ``(vkey, j, nb_features)`` with ``j = 0..k-1``: slot ``j`` of the
    ``k`` nearest rows, nearest first (a vector's own duplicates come first,
    at distance 0; ties beyond that are broken by key).  ``vkey`` is the
    smallest key holding the vector.
    """
    vectors = minority.groupBy("features").agg(F.count(F.lit(1)).alias("mult"), F.min(key).alias("vkey"))
    near = near_vectors(materialize(vectors, "minority-vectors"), n_features, k).filter(F.col("copies") > 0)
    order = Window.partitionBy("x").orderBy("distance", "y").rowsBetween(Window.unboundedPreceding, 0)
    ranked = near.withColumn("_hi", F.sum("copies").over(order)).withColumn("_lo", F.col("_hi") - F.col("copies"))
    # Spread each neighbour vector over the row slots it fills among the first k.
    slots = ranked.filter(F.col("_lo") < F.lit(k)).select(
        F.col("x").alias("vkey"), F.col("features").alias("nb_features"),
        F.explode(F.sequence(F.col("_lo"), F.least(F.col("_hi"), F.lit(k)) - F.lit(1))).alias("j"),
    )
    return slots.select("vkey", F.col("j").cast("int"), "nb_features")


def smote_balance(
    rows: DataFrame,
    k: int = K_NEIGHBOURS,
    seed: int = 42,
    key: str = "hadm_id",
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Input ``key, features (array<double>), label``; output adds ``is_synthetic``.

    Rows with a null feature are dropped (they can be neither parents nor
    output).  Synthetic rows have a null key and the minority label.
    """
    spark = rows.sparkSession
    complete = rows.filter(F.col("features").isNotNull() & is_complete(F.col("features")))
    original = complete.select(key, "features", F.col("label").cast("double"), F.lit(False).alias("is_synthetic"))
    counts = {r["label"]: r["n"] for r in complete.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return original
    (min_label, m), (_, big) = sorted(counts.items(), key=lambda kv: (kv[1], kv[0]))
    to_make = big - m
    if to_make == 0:
        return original

    minority = complete.filter(F.col("label") == F.lit(min_label)).select(key, "features")
    indexed = sorted_positions(
        minority.withColumn("_h", keyed_uniform(f"{seed}-parents", F.col(key))), "_h", key, _buckets_for(m)
    ).select(F.col("_pos").alias("_parent"), F.col(key).alias("_x"), F.col("features").alias("_xf"))

    draws = spark.range(to_make).withColumnRenamed("id", "_i").withColumn(
        "_parent", F.floor(keyed_uniform(f"{seed}-p", F.col("_i")) * F.lit(float(m))).cast("long")
    )
    parents = draws.join(indexed, "_parent")
    k_eff = min(k, m - 1)
    if k_eff <= 0:
        synth = parents.select(F.col("_xf").alias("features"))
    else:
        nbs = nearest_neighbours(minority, k_eff, key, n_features)
        parents = parents.withColumn(
            "j", F.floor(keyed_uniform(f"{seed}-j", F.col("_i")) * F.lit(float(k_eff))).cast("int")
        )
        # Parents find their neighbour slots through their vector (rows with equal features share one).
        joined = parents.join(nbs.withColumnRenamed("vkey", "_vk").join(
            minority.groupBy("features").agg(F.min(key).alias("_vk")).withColumnRenamed("features", "_xf"), "_vk"
        ), ["_xf", "j"], "left")
        g = keyed_uniform(f"{seed}-g", F.col("_i"))
        y = F.coalesce(F.col("nb_features"), F.col("_xf"))
        mixed = F.zip_with(F.col("_xf"), y, lambda a, b: a + g * (b - a))
        synth = joined.select(mixed.alias("features"))
    rounded = F.transform(
        F.col("features"), lambda v, i: F.when(i < ROUNDED_FEATURES, F.bround(v, 0)).otherwise(v)
    )
    synthetic = synth.select(
        F.lit(None).cast("long").alias(key),
        rounded.alias("features"),
        F.lit(float(min_label)).alias("label"),
        F.lit(True).alias("is_synthetic"),
    )
    return original.unionByName(synthetic)
