"""Stay-level jobs against brute-force SQL in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from readmit.plans import stays
from tests.conftest import assert_same_rows, duck_for, sf_dir

CASES = [
    (stays.readmission_rates_by_type, stays.READMISSION_RATES_BY_TYPE_SQL),
    (stays.readmission_rates_row_adjacency, stays.READMISSION_RATES_ROW_ADJACENCY_SQL),
    (stays.readmission_rates_by_insurance, stays.READMISSION_RATES_BY_INSURANCE_SQL),
    (stays.readmission_rates_by_ethnicity_group, stays.READMISSION_RATES_BY_ETHNICITY_GROUP_SQL),
    (stays.admissions_per_patient, stays.ADMISSIONS_PER_PATIENT_SQL),
    (stays.repeat_patient_admissions, stays.REPEAT_PATIENT_ADMISSIONS_SQL),
    (stays.next_admission, stays.NEXT_ADMISSION_SQL),
    (stays.readmission_gaps, stays.READMISSION_GAPS_SQL),
    (stays.readmission_label, stays.READMISSION_LABEL_SQL),
    (stays.cohort_funnel_counts, stays.COHORT_FUNNEL_COUNTS_SQL),
    (stays.weekly_readmission_rate, stays.WEEKLY_READMISSION_RATE_SQL),
    (stays.earliest_admissions, stays.EARLIEST_ADMISSIONS_SQL),
    (stays.comorbidity_means, stays.COMORBIDITY_MEANS_SQL),
    (stays.comorbidity_means_zero_filled, stays.COMORBIDITY_MEANS_ZERO_FILLED_SQL),
    (stays.category_groups, stays.CATEGORY_GROUPS_SQL),
    (stays.stay_demographics, stays.STAY_DEMOGRAPHICS_SQL),
    (stays.age_formulas, stays.AGE_FORMULAS_SQL),
    (stays.post_discharge_outcomes, stays.POST_DISCHARGE_OUTCOMES_SQL),
    (stays.patients_for_batches, stays.PATIENTS_FOR_BATCHES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, sf):
    source = sf_dir(sf)
    assert_same_rows(job(spark, source), duck_for(source), sql)


def test_known_rates_sf001(spark):
    """Flagship counts on the smallest tables stay stable across changes."""
    got = {r["admission_type"]: (r["stays"], r["readmit_30"], r["readmit_90"])
           for r in stays.readmission_rates_by_type(spark, sf_dir("sf0.001")).collect()}
    want = {r[0]: tuple(r[1:4]) for r in duck_for(sf_dir("sf0.001")).execute(
        stays.READMISSION_RATES_BY_TYPE_SQL).fetchall()}
    assert got == want
