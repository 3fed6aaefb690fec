"""Age at admission.

Three formulas are in use and kept apart on purpose:

* training: whole days between the dates, / 365, rounded half up to 1 place;
* serving: whole days / 364.25, rounded half up to a whole number;
* record: elapsed seconds / (365 * 86400), rounded half to even to a whole number.

All are computed with Spark date and interval arithmetic, so birth dates
centuries before admission (masked ages of very old patients) do not
overflow.  Ages above ``mask_threshold`` are masked ages and become
``masked_age``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK_THRESHOLD = 200.0
MASKED_AGE = 91.0
SECONDS_PER_YEAR = 365 * 86400


def cap_masked_age(age: Column, threshold: float = MASK_THRESHOLD, masked: float = MASKED_AGE) -> Column:
    """An age above ``threshold`` becomes ``masked``; null stays null."""
    return F.when(age > threshold, F.lit(masked)).otherwise(age)


def days_between(start: Column, end: Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(end), F.to_date(start))


def age_training(dob: Column, admittime: Column) -> Column:
    return cap_masked_age(F.round(days_between(dob, admittime) / F.lit(365.0), 1))


def age_serving(dob: Column, admittime: Column) -> Column:
    return cap_masked_age(F.round(days_between(dob, admittime) / F.lit(364.25), 0))


def age_record(dob: Column, admittime: Column) -> Column:
    seconds = F.timestamp_diff("SECOND", dob, admittime)
    return cap_masked_age(F.bround(seconds / F.lit(float(SECONDS_PER_YEAR)), 0))


AGE_FORMULAS = {"training": age_training, "serving": age_serving, "record": age_record}


def age_at_admission(dob: Column, admittime: Column, formula: str = "training") -> Column:
    """Age by the named formula, masked ages capped."""
    return AGE_FORMULAS[formula](dob, admittime)
