"""Per-stay means of DRG severity and mortality.

Two rules are in use and both are kept:

* :func:`comorbidity_means` (training and scoring) averages the non-null
  scores and gives 0.0 when a stay has none;
* :func:`comorbidity_means_zero_filled` (display records) counts a missing
  score as 0, so severities 3, 3 and null give 2.0 rather than 3.0.

Repeated DRG rows all count in both.  The aggregates are partial
(map-side) so a stay with many rows never ships them all to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comorbidity_means(drg_codes: DataFrame, mortality_from: str = "drg_mortality") -> DataFrame:
    """``hadm_id, avg_severity, avg_mortality``: means skipping nulls, 0.0 when all are null.

    ``mortality_from="drg_severity"`` reproduces an older variant that
    derived the mortality mean from the severity column.
    """
    return drg_codes.groupBy("hadm_id").agg(
        F.coalesce(F.avg("drg_severity"), F.lit(0.0)).alias("avg_severity"),
        F.coalesce(F.avg(mortality_from), F.lit(0.0)).alias("avg_mortality"),
    )


def comorbidity_means_zero_filled(drg_codes: DataFrame) -> DataFrame:
    """``hadm_id, avg_drg_severity, avg_drg_mortality`` with missing scores counted as 0."""
    return drg_codes.groupBy("hadm_id").agg(
        F.avg(F.coalesce(F.col("drg_severity"), F.lit(0))).cast("double").alias("avg_drg_severity"),
        F.avg(F.coalesce(F.col("drg_mortality"), F.lit(0))).cast("double").alias("avg_drg_mortality"),
    )


def attach_comorbidity(stays: DataFrame, drg_codes: DataFrame) -> DataFrame:
    """Add ``avg_severity`` and ``avg_mortality`` (0.0 for stays without DRG rows).

    The DRG table is reduced to one row per stay before the join, so the
    join is one-to-one on ``hadm_id``.
    """
    means = comorbidity_means(drg_codes)
    return stays.join(means, "hadm_id", "left").fillna(0.0, subset=["avg_severity", "avg_mortality"])
