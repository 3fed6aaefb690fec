"""Readmission counts and rates.

A stay counts as readmitted within ``h`` days when its gap is 1 to ``h``
days; gaps of 0 (a last stay, or a same-day return) and negative gaps
(overlapping stays) do not count.  All rates are one aggregation with
partial (map-side) aggregation, so a hot group is pre-aggregated in every
task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readmit.operators.episodes import readmitted_within


def readmission_rates(
    stays: DataFrame,
    group_cols: Sequence[str],
    horizons: Sequence[int] = (30, 90),
    gap_col: str = "days_to_readmission",
) -> DataFrame:
    """``stays``, ``readmit_<h>`` and ``rate_<h>`` per group (null keys form their own group)."""
    gap = F.col(gap_col)
    aggs = [F.count(F.lit(1)).alias("stays")]
    aggs += [
        F.sum(F.when(readmitted_within(gap, h), F.lit(1)).otherwise(F.lit(0))).cast("long").alias(f"readmit_{h}")
        for h in horizons
    ]
    grouped = stays.groupBy(*group_cols).agg(*aggs)
    return grouped.select(
        *group_cols,
        "stays",
        *[f"readmit_{h}" for h in horizons],
        *[(F.col(f"readmit_{h}") / F.col("stays")).alias(f"rate_{h}") for h in horizons],
    )


def readmission_rate_overall(training_table: DataFrame) -> DataFrame:
    """One row: stays, readmitted (label 1.0) and their ratio; null ratio for no rows."""
    return training_table.agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if(F.col("label") == 1.0).alias("readmitted"),
    ).select(
        "stays",
        "readmitted",
        F.when(F.col("stays") > 0, F.col("readmitted") / F.col("stays")).alias("readmission_rate"),
    )


def label_rates(stays: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """stays, readmitted (label 1.0) and readmission_rate per group."""
    return stays.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if(F.col("label") == 1.0).alias("readmitted"),
    ).withColumn("readmission_rate", F.col("readmitted") / F.col("stays"))


def week_ending(ts_col: str) -> F.Column:
    """The Sunday that ends the Monday-to-Sunday week holding the date of ``ts_col``."""
    return F.next_day(F.date_sub(F.to_date(F.col(ts_col)), 1), "Sun")


def weekly_rate(stays: DataFrame, horizon: int = 30) -> DataFrame:
    """Per discharge week: stays, readmitted within ``horizon`` days, and the rate."""
    gap = F.col("days_to_readmission")
    return (
        stays.groupBy(week_ending("dischtime").alias("week_ending"))
        .agg(
            F.count(F.lit(1)).alias("stays"),
            F.count_if(readmitted_within(gap, horizon)).alias("readmitted"),
        )
        .withColumn("readmission_rate", F.col("readmitted") / F.col("stays"))
    )
