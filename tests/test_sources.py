"""Text sources, SQL over named frames, and plan shape checks."""

from __future__ import annotations

import pytest

from tests.conftest import sf_dir


PLAN_QUERIES = [
    ("stays", "readmission_rates_by_type"), ("stays", "cohort_funnel_counts"), ("modelling", "build_training_table"),
    ("modelling", "cohort_reference_values"), ("records", "cohort_comparison"), ("worklist", "flatten_record_docs"),
    ("model_jobs", "score_admissions"),
]


@pytest.mark.parametrize("module,name", PLAN_QUERIES)
def test_plans_run_no_python(spark, module, name):
    import importlib

    job = getattr(importlib.import_module(f"readmit.plans.{module}"), name)
    plan = job(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan
