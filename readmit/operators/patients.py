"""Patient lookups attached to stays.

The patients table is keyed by ``subject_id``.  Lookups reduce it to one
row per patient first (the row with the smallest ``row_id``), so a
repeated patient row can never multiply stays in a join.  The reduced table
is written once, because a join with a stored table can split a patient who
has very many stays over several tasks; one with an aggregate can't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readmit.functions.ages import age_at_admission
from readmit.session import materialize


def one_row_per_patient(patients: DataFrame, columns: list[str], stored: bool = True) -> DataFrame:
    """``subject_id`` plus ``columns`` from the patient row with the smallest ``row_id``; ``stored`` writes the result once."""
    picked = F.min_by(F.struct(*[F.col(c) for c in columns]), F.col("row_id")).alias("_p")
    people = patients.filter(F.col("subject_id").isNotNull()).groupBy("subject_id").agg(picked)
    people = people.select("subject_id", *[F.col(f"_p.{c}").alias(c) for c in columns])
    return materialize(people, "patients") if stored else people


def patients_of(stays: DataFrame, patients: DataFrame) -> DataFrame:
    """The rows of the patients whom a few stays belong to."""
    return patients.join(stays.select("subject_id").distinct(), "subject_id", "left_semi")


def living_patients(patients: DataFrame) -> DataFrame:
    """Patients with a row marked as not known to have died (``expire_flag = 0``)."""
    return patients.filter(F.col("expire_flag") == 0)


def keep_living(stays: DataFrame, patients: DataFrame) -> DataFrame:
    """Stays whose patient has a living row; stays without a patient row are dropped."""
    return stays.join(living_patients(patients).select("subject_id"), "subject_id", "left_semi")


def attach_demographics(stays: DataFrame, patients: DataFrame, how: str = "left", few: bool = False) -> DataFrame:
    """Add ``gender`` and ``dob``; a left join keeps stays without a patient row.

    For ``few`` stays only their own patients are read on, and nothing is written.
    """
    people = one_row_per_patient(patients_of(stays, patients) if few else patients, ["gender", "dob"], stored=not few)
    return stays.join(people, "subject_id", how)


def stay_demographics(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Every stay with gender, birth date and training-formula age; no stay is dropped."""
    return attach_demographics(admissions.select("hadm_id", "subject_id", "admittime"), patients).select(
        "hadm_id", "subject_id", "gender", "dob", age_at_admission(F.col("dob"), F.col("admittime")).alias("age")
    )


def age_formulas(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Age at admission by the training, serving and record formulas, for stays with a patient row."""
    stays = attach_demographics(admissions.select("hadm_id", "subject_id", "admittime"), patients, "inner")
    dob, adm = F.col("dob"), F.col("admittime")
    return stays.select(
        "hadm_id",
        age_at_admission(dob, adm, "training").alias("age_training"),
        age_at_admission(dob, adm, "serving").alias("age_serving"),
        age_at_admission(dob, adm, "record").alias("age_record"),
    )


def patients_for_batches(batches: DataFrame, admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Patient rows behind the known stays of each discharge batch, once per batch and patient."""
    stays = batches.filter(F.col("hadm_id").isNotNull()).join(
        admissions.select("hadm_id", "subject_id"), "hadm_id", "inner"
    )
    pairs = stays.select("batch_id", "subject_id").distinct()
    return pairs.join(one_row_per_patient(patients, ["gender", "dob", "expire_flag"]), "subject_id", "inner").select(
        "batch_id", "subject_id", "gender", "dob", "expire_flag"
    )
