"""Batch records, worklist snapshot and dashboard queries against DuckDB, plus JSON exports."""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest

from readmit.plans import records, worklist
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, sf_dir

CASES = [
    (records.batch_stays, records.BATCH_STAYS_SQL),
    (records.patient_records, records.PATIENT_RECORDS_SQL),
    (records.cohort_comparison, records.COHORT_COMPARISON_SQL),
    (worklist.flatten_record_docs, worklist.FLATTEN_RECORD_DOCS_SQL),
    (worklist.refresh_worklist, worklist.REFRESH_WORKLIST_SQL),
    (worklist.query_worklist, worklist.QUERY_WORKLIST_SQL),
    (worklist.worklist_page_count, worklist.WORKLIST_PAGE_COUNT_SQL),
    (worklist.worklist_top_risk, worklist.WORKLIST_TOP_RISK_SQL),
    (worklist.admission_lookup, worklist.ADMISSION_LOOKUP_SQL),
    (worklist.worklist_display_columns, worklist.WORKLIST_DISPLAY_COLUMNS_SQL),
    (worklist.risk_score_auc, worklist.RISK_SCORE_AUC_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, sf):
    source = sf_dir(sf)
    assert_same_rows(job(spark, source), duck_for(source), sql)


def test_patient_documents_hold_the_records(spark):
    source = sf_dir("sf0.01")
    bodies = records.patient_documents(spark, source).collect()
    recs = records.patient_records(spark, source).collect()
    by_batch = Counter(r["batch_id"] for r in recs)
    assert {r["batch_id"]: r["record_count"] for r in bodies} == dict(by_batch)
    for row in bodies:
        doc = json.loads(row["body"])
        assert doc["count"] == row["record_count"] == len(doc["documents"])
        first = doc["documents"][0]["patientInfo"]
        assert set(first) == {
            "subject_id", "admission_type", "diagnosis", "insurance", "ethnicity", "language", "marital_status",
            "gender", "admittime", "dischtime", "dob", "avg_drg_severity", "avg_drg_mortality", "age",
        }


def test_risk_score_documents_map_every_entry(spark):
    source = sf_dir("sf0.01")
    out = worklist.risk_score_documents(spark, source).collect()
    sql = f"WITH {worklist._FLAT_CTE} SELECT doc_id, hadm_id, readmission_risk FROM f"
    want = {}
    for doc_id, hadm_id, risk in rows_of_duck(duck_for(source), sql, ["doc_id", "hadm_id", "readmission_risk"]):
        want.setdefault(doc_id, {})[str(hadm_id)] = {"readmissionRisk": risk}
    got = {r["doc_id"]: json.loads(r["body"]) for r in out}
    assert got == want
    assert all(r["stays"] == len(got[r["doc_id"]]) for r in out)


def test_sample_discharge_batch_is_repeatable_and_uniform(spark):
    source = sf_dir("sf0.01")
    first = records.sample_discharge_batch(spark, source, n=20_000, seed=3).collect()
    again = records.sample_discharge_batch(spark, source, n=20_000, seed=3).collect()
    assert sorted(first) == sorted(again)
    assert sorted(r["draw"] for r in first) == list(range(1, 20_001))
    pool = {r[0] for r in duck_for(source).execute("SELECT DISTINCT hadm_id FROM admissions").fetchall()}
    counts = Counter(r["hadm_id"] for r in first)
    assert set(counts) <= pool
    expected = 20_000 / len(pool)
    chi2 = sum((counts.get(h, 0) - expected) ** 2 / expected for h in pool)
    dof = len(pool) - 1
    # Wilson-Hilferty bound for a chi-square test at about the 1e-6 level.
    bound = dof * (1 - 2 / (9 * dof) + 4.75 * math.sqrt(2 / (9 * dof))) ** 3
    assert chi2 < bound


def test_query_worklist_pages_cover_rows_once(spark):
    source = sf_dir("sf0.01")
    total = worklist.worklist_page_count(spark, source).first()["total"]
    seen = []
    page = 1
    while True:
        rows = worklist.query_worklist(spark, source, page=page, sort="age", descending=False).collect()
        if not rows:
            break
        assert [r["position"] for r in rows] == list(range(15 * (page - 1) + 1, 15 * (page - 1) + 1 + len(rows)))
        seen += [r["hadm_id"] for r in rows]
        page += 1
    assert len(seen) == len(set(seen)) == total


def test_tier_filter_keeps_only_that_tier(spark):
    source = sf_dir("sf0.01")
    rows = worklist.query_worklist(spark, source, level="high").collect()
    assert all(r["risk_tier"] == "high" for r in rows)


def test_read_snapshot_reports_rows(spark):
    source = sf_dir("sf0.01")
    published = worklist.refresh_worklist(spark, source).count()
    snapshot, rows = worklist.read_snapshot(spark, source)
    assert snapshot is not None and rows == snapshot.count() and rows >= 1
    assert published >= 1


def test_admission_lookup_by_id_and_absent_id(spark):
    source = sf_dir("sf0.01")
    snap = worklist.refresh_worklist(spark, source).collect()
    some = snap[len(snap) // 2]
    got = worklist.admission_lookup(spark, source, hadm_id=some["hadm_id"]).collect()
    assert len(got) == 1 and got[0]["readmission_risk"] == some["readmission_risk"]
    assert worklist.admission_lookup(spark, source, hadm_id=-1).count() == 0
