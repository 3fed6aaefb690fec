"""Tuning jobs: shapes and ranges of their summaries on the sample tables."""

from __future__ import annotations

from readmit.plans import model_jobs
from tests.conftest import sf_dir


def test_default_forest_covers_its_input(spark):
    row = model_jobs.train_default_forest(spark, sf_dir("sf0.01")).first()
    assert row["train_rows"] > 0 and row["validation_rows"] > 0
    assert 0.0 <= row["validation_auc"] <= 1.0


def test_depth_sweep_marks_one_best_depth(spark):
    rows = model_jobs.tune_forest_depth(spark, sf_dir("sf0.01")).collect()
    assert sorted(r["max_depth"] for r in rows) == [1, 2, 4, 6, 8, 10, 12, 14]
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1
    top = max(r["test_auc"] for r in rows)
    assert best[0]["test_auc"] == top
    assert best[0]["max_depth"] == min(r["max_depth"] for r in rows if r["test_auc"] == top)
    assert all(0.0 <= r["train_auc"] <= 1.0 and 0.0 <= r["test_auc"] <= 1.0 for r in rows)


def test_grid_search_reports_every_point(spark):
    rows = model_jobs.grid_search_forest(spark, sf_dir("sf0.01")).collect()
    assert sorted((r["num_trees"], r["max_depth"]) for r in rows) == [
        (t, d) for t in (15, 20, 25) for d in (6, 8, 12)
    ]
    assert all(r["repeats"] == 5 and 0.0 <= r["mean_auc"] <= 1.0 for r in rows)


def test_splits_keep_patients_together_and_share_near_ten_percent(spark):
    source = sf_dir("sf0.01")
    by_patient = {}
    for r in model_jobs.patient_level_split(spark, source).collect():
        by_patient.setdefault(r["subject_id"], set()).add(r["split"])
    assert all(len(sides) == 1 for sides in by_patient.values())
    n = len(by_patient)
    held = sum(1 for sides in by_patient.values() if "holdout" in sides) / n
    assert abs(held - 0.1) <= 4 * (0.09 / n) ** 0.5
    stays = model_jobs.split_train_holdout(spark, source).collect()
    share = sum(1 for r in stays if r["split"] == "holdout") / len(stays)
    assert len({r["hadm_id"] for r in stays}) == len(stays)
    assert abs(share - 0.1) <= 4 * (0.09 / len(stays)) ** 0.5
