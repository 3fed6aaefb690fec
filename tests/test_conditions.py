"""Audits and condition figures: equal to their reference SQL, and right on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from readmit.plans import audit, conditions, questions, stays
from readmit.sources.tables import ADMISSIONS, DRG_CODES, PATIENTS
from tests.conftest import assert_same_rows, duck_for, sf_dir

QUERIES = [
    (audit.audit_hospital_tables, audit.AUDIT_HOSPITAL_TABLES_SQL),
    (conditions.excess_readmissions_by_drg, conditions.EXCESS_READMISSIONS_BY_DRG_SQL),
    (questions.readmissions_by_group, questions.READMISSIONS_BY_GROUP_SQL),
    (stays.stay_history_features, stays.STAY_HISTORY_FEATURES_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_equals_reference_sql(spark, query, sql):
    folder = sf_dir("sf0.01")
    assert_same_rows(query(spark, folder), duck_for(folder), sql)


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_audit_names_every_offending_row(spark):
    day = lambda n: dt.datetime(2150, 1, 1) + dt.timedelta(days=n)
    stay = lambda i, patient, start, end, died=0: {"row_id": i, "hadm_id": i, "subject_id": patient, "admittime": day(start), "dischtime": day(end), "hospital_expire_flag": died}
    admissions = table(spark, ADMISSIONS, [stay(1, 1, 0, 9), stay(2, 1, 5, 4), stay(3, 7, 0, 1), stay(4, 2, 50, 51, 1), stay(5, 2, -900, -899)])
    patients = table(spark, PATIENTS, [{"row_id": 1, "subject_id": 1, "expire_flag": 1}, {"row_id": 2, "subject_id": 2, "expire_flag": 0, "dod": day(40), "dob": day(-800)}])
    code = lambda i, patient, stay, text=None: {"row_id": i, "subject_id": patient, "hadm_id": stay, "drg_type": "APR", "description": text}
    codes = table(spark, DRG_CODES, [code(1, 1, 1), code(2, 1, 1), code(3, 1, 1), code(4, 1, 1, "x"), code(5, 2, 1), code(6, 1, 99)])
    found = {(r.rule, r.row_id) for r in audit.offending_rows(admissions, patients, codes).collect()}
    assert found == {
        ("overlaps_next", 1), ("ends_before_start", 2), ("no_patient", 3), ("after_death", 4), ("death_conflict", 4), ("before_birth", 5),
        ("repeated", 2), ("repeated", 3), ("other_patient", 5), ("no_stay", 6)}


def test_repeated_codes_change_nothing(spark):
    rows = [(i, float(i % 3 == 0), "URGENT" if i % 2 else "ELECTIVE", 30.0 + i) for i in range(12)]
    training = spark.createDataFrame(rows, "hadm_id long, label double, admission_type string, age double")
    codes = spark.createDataFrame([(i, "APR" if i % 4 else "APR ", "01") for i in range(12)], "hadm_id long, drg_type string, drg_code string")
    once, twice = (conditions.excess_readmissions(training, c).collect() for c in (codes, codes.union(codes)))
    assert once == twice and len(once) == 1
    assert (once[0].stays, once[0].readmitted, once[0].excess_ratio) == (12, 4, pytest.approx(1.0))
