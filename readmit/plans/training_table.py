"""The labelled modelling table and the per-stay feature table used for scoring.

:func:`build_training_table` is one lazy plan: stay pairing (one window
shuffle on the patient id), the eligibility and adult filters, a semi-join
to living patients, the per-stay DRG means (aggregated before the join) and
the column rules.  Spark chooses join strategies at run time; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readmit.functions.ages import age_at_admission
from readmit.functions.categories import ethnicity_group, language_group, marital_group
from readmit.operators.comorbidity import attach_comorbidity
from readmit.operators.episodes import eligible, readmitted_within, with_gap
from readmit.operators.patients import attach_demographics, living_patients, one_row_per_patient

TRAINING_COLUMNS = [
    "hadm_id", "subject_id", "admission_type", "insurance", "gender", "ethn", "lang", "status",
    "age", "avg_severity", "avg_mortality", "days_to_readmission", "label",
]


def is_adult(admission_type: Column) -> Column:
    """Adults are defined by admission type: not a newborn stay, and the type is known."""
    return admission_type.isNotNull() & (admission_type != "NEWBORN")


def label_column(gap: Column, horizon: int = 30) -> Column:
    return F.when(readmitted_within(gap, horizon), F.lit(1.0)).otherwise(F.lit(0.0))


def _feature_columns() -> list[Column]:
    return [
        "hadm_id",
        "subject_id",
        "admission_type",
        "insurance",
        "gender",
        ethnicity_group(F.col("ethnicity")).alias("ethn"),
        language_group(F.col("admission_type"), F.col("language")).alias("lang"),
        marital_group(F.col("marital_status")).alias("status"),
        age_at_admission(F.col("dob"), F.col("admittime"), "training").alias("age"),
        F.col("avg_severity").cast("double").alias("avg_severity"),
        F.col("avg_mortality").cast("double").alias("avg_mortality"),
    ]


def build_training_table(
    admissions: DataFrame,
    patients: DataFrame,
    drg_codes: DataFrame,
    horizon: int = 30,
    survivors_only: bool = True,
) -> DataFrame:
    """One row per eligible adult stay of a living patient, with features and label.

    With ``survivors_only`` off, stays of patients who later died are kept.
    """
    stays = eligible(with_gap(admissions)).filter(is_adult(F.col("admission_type")))
    people = one_row_per_patient(living_patients(patients) if survivors_only else patients, ["gender", "dob"])
    stays = attach_comorbidity(stays.join(people, "subject_id", "inner"), drg_codes)
    return stays.select(
        *_feature_columns(),
        F.col("days_to_readmission").cast("int").alias("days_to_readmission"),
        label_column(F.col("days_to_readmission"), horizon).alias("label"),
    )


def stay_features(admissions: DataFrame, patients: DataFrame, drg_codes: DataFrame, few: bool = False) -> DataFrame:
    """The modelling features of any stay, without cohort filters or label; ``few`` is for the stays of a batch.

    Patients are left-joined, so a stay without a patient row (or with a
    null birth date) is kept with a null age and gender.
    """
    cols = ["hadm_id", "subject_id", "admittime", "admission_type", "insurance",
            "ethnicity", "language", "marital_status"]
    stays = attach_demographics(admissions.select(*cols), patients, "left", few)
    return attach_comorbidity(stays, drg_codes).select(*_feature_columns())
