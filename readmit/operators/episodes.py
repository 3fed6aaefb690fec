"""Stay pairing: each stay and the same patient's next stay.

A patient's stays are ordered by ``(admittime, hadm_id)``; the next stay is
the following row in that order.  This replaces a self-join on consecutive
load ids, which breaks when ids have gaps or were loaded out of time order.
(That older pairing is kept as :func:`with_row_adjacent_stay` for
comparison with historical figures.)

Skew: one patient id may hold a large share of all stays (for instance a
placeholder id for unidentified registrations).  Stays are therefore ordered
within each patient and calendar month, and a month's last stay is joined to
the first stay of the patient's next month from a table with one short row
per patient and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readmit.functions.ages import days_between
from readmit.session import materialize


def with_next_stay(admissions: DataFrame) -> DataFrame:
    """Add ``next_hadm_id``, ``next_admittime`` and ``num_admissions`` to every stay.

    ``next_*`` are null for a patient's last stay.  ``num_admissions`` is the
    patient's number of stays.  All input columns are kept.
    """
    # Keys without nulls, the same in the window and in the join, so that the stays are shuffled once.
    keys = ["_subject", "_unknown", "_month"]
    stays = admissions.withColumns({
        "_subject": F.coalesce("subject_id", F.lit(0)), "_unknown": F.isnull("subject_id"),
        "_month": F.coalesce(F.year("admittime") * 12 + F.month("admittime"), F.lit(0)),
    })
    paired = stays.withColumn("_next", F.lead(F.struct("admittime", "hadm_id")).over(Window.partitionBy(*keys).orderBy("admittime", "hadm_id")))
    months = Window.partitionBy("_subject", "_unknown")
    firsts = stays.groupBy(*keys).agg(
        F.min(F.struct("admittime", "hadm_id")).alias("_first"), F.count(F.lit(1)).alias("_rows")
    ).select(*keys, F.lead("_first").over(months.orderBy("_month")).alias("_later"), F.sum("_rows").over(months).alias("num_admissions"))
    following = F.coalesce("_next", "_later")
    return paired.join(firsts, keys, "left").select(
        *admissions.columns,
        following["hadm_id"].alias("next_hadm_id"),
        following["admittime"].alias("next_admittime"),
        "num_admissions",
    )


def with_row_adjacent_stay(admissions: DataFrame) -> DataFrame:
    """Pair stay b with the same patient's stay whose ``row_id`` is ``b.row_id + 1``.

    The historical definition of the next stay; times are ignored.  An
    equi-join on ``(subject_id, row_id)``, so even a patient with many stays
    spreads over many shuffle partitions.
    """
    nxt = admissions.select(
        "subject_id",
        (F.col("row_id") - F.lit(1)).alias("row_id"),
        F.col("hadm_id").alias("next_hadm_id"),
        F.col("admittime").alias("next_admittime"),
    )
    return admissions.join(nxt, ["subject_id", "row_id"], "left")


def admissions_per_patient(admissions: DataFrame) -> DataFrame:
    """Number of stays of each patient id found in the admissions table."""
    return admissions.groupBy("subject_id").agg(F.count(F.lit(1)).alias("num_admissions"))


def repeat_patient_admissions(admissions: DataFrame) -> DataFrame:
    """Stays of patients admitted more than once, with the patient's stay count."""
    # Written first, so that the join can split a patient who has very many stays.
    counts = materialize(admissions_per_patient(admissions).filter(F.col("num_admissions") > 1), "repeat-patients")
    return admissions.join(counts, "subject_id", "inner").select(
        "row_id", "subject_id", "hadm_id", "admittime", "dischtime", "num_admissions"
    )


def gap_days(stays_with_next: DataFrame) -> Column:
    """Calendar days from discharge to the next admission; null without a next stay."""
    return days_between(F.col("dischtime"), F.col("next_admittime"))


def next_admission(admissions: DataFrame) -> DataFrame:
    """One row per stay that has a following stay: both ids, both times and the gap in days."""
    paired = with_next_stay(admissions)
    return paired.filter(F.col("next_hadm_id").isNotNull()).select(
        "subject_id",
        F.col("hadm_id").alias("disch_hadm_id"),
        F.col("next_hadm_id").alias("admit_hadm_id"),
        F.col("dischtime").alias("dischargetime"),
        F.col("next_admittime").alias("readmittime"),
        gap_days(paired).cast("int").alias("days_until_readmission"),
    )


def eligible(stays: DataFrame) -> DataFrame:
    """Stays with chart data and no death in hospital."""
    return stays.filter((F.col("has_chartevents_data") == 1) & (F.col("hospital_expire_flag") == 0))


def with_gap(admissions: DataFrame, adjacency: str = "time") -> DataFrame:
    """All stays with ``next_hadm_id``, ``next_admittime`` and ``days_to_readmission``.

    ``days_to_readmission`` is 0 when there is no next stay, as the
    modelling table defines it (a same-day return is also 0).  ``adjacency``
    is ``"time"`` (the default) or ``"row_id"`` for the historical pairing.
    """
    if adjacency == "time":
        paired = with_next_stay(admissions)
    elif adjacency == "row_id":
        paired = with_row_adjacent_stay(admissions)
    else:
        raise ValueError(f"unknown adjacency {adjacency!r}")
    return paired.withColumn("days_to_readmission", F.coalesce(gap_days(paired), F.lit(0)).cast("int"))


def readmission_gaps(admissions: DataFrame) -> DataFrame:
    """Eligible stays with the gap to the next stay (0 for a last stay).

    Pairing runs over all stays, so a return that is itself ineligible still
    counts.  ``num_admissions`` is set only when a next stay exists.
    """
    gaps = eligible(with_gap(admissions))
    has_next = F.col("next_hadm_id").isNotNull()
    return gaps.select(
        "hadm_id", "subject_id", "admittime", "admission_type", "ethnicity",
        F.coalesce(F.col("marital_status"), F.lit("UNKNOWN")).alias("marital_status"),
        "insurance", "language", "next_hadm_id",
        F.when(has_next, F.col("num_admissions")).cast("long").alias("num_admissions"),
        "days_to_readmission",
    )


def readmitted_within(gap: Column, horizon: int) -> Column:
    """True when a gap counts as a readmission within ``horizon`` days (1 to horizon)."""
    return gap.between(1, horizon)


def readmission_label(gaps: DataFrame, horizon: int = 30) -> DataFrame:
    """1.0 when the next stay starts 1 to ``horizon`` days after discharge, else 0.0."""
    return gaps.select(
        "hadm_id",
        "days_to_readmission",
        F.when(readmitted_within(F.col("days_to_readmission"), horizon), F.lit(1.0))
        .otherwise(F.lit(0.0))
        .alias("label"),
    )
