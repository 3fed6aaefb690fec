"""Scores from the saved model agree across the jobs that serve them."""

from __future__ import annotations

import pytest

from readmit.plans import model_jobs, records
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def trained(spark):
    source = sf_dir("sf0.01")
    summary = model_jobs.train_readmission_model(spark, source).first()
    return source, summary


def test_holdout_evaluation_repeats_training_auc(spark, trained):
    source, summary = trained
    again = model_jobs.holdout_evaluation(spark, source).first()
    assert again["rows"] == summary["holdout_rows"]
    assert again["auc"] == pytest.approx(summary["holdout_auc"])
    assert 0.0 <= again["auc"] <= 1.0


def test_bulk_and_batch_scores_agree(spark, trained):
    source, _ = trained
    batch = {(r["hadm_id"], r["readmission_risk"]) for r in model_jobs.score_admissions(spark, source).collect()}
    bulk = {r["hadm_id"]: r["readmission_risk"] for r in model_jobs.bulk_score_stays(spark, source).collect()}
    assert batch and all(bulk[h] == risk for h, risk in batch)


def test_probability_and_votes_in_range(spark, trained):
    source, _ = trained
    rows = model_jobs.score_probability(spark, source).collect()
    scored = [r for r in rows if r["vote_share"] is not None]
    assert scored and all(0.0 <= r["probability"] <= 1.0 for r in scored)
    assert all(abs(r["vote_share"] * 20 - round(r["vote_share"] * 20)) < 1e-9 for r in scored)
    assert all(r["probability"] is None for r in rows if r["vote_share"] is None)


def test_scored_records_carry_their_own_scores(spark, trained):
    source, _ = trained
    scores = {(r["batch_id"], r["hadm_id"]): r["readmission_risk"]
              for r in model_jobs.score_admissions(spark, source).collect()}
    for r in records.scored_patient_records(spark, source).collect():
        assert r["readmission_risk"] == scores[(r["batch_id"], r["hadm_id"])]
