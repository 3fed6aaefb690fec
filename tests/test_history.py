"""History features and stay pairing against plain versions, with one patient holding most stays."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from readmit.operators.episodes import with_next_stay

rng = random.Random(11)


@pytest.fixture(scope="module")
def rows():
    start = dt.datetime(2150, 1, 1)
    out = []
    for i in range(500):
        begin = start + dt.timedelta(hours=rng.choice([0, 0, 6, 30]) + 24 * rng.randrange(900))
        end = begin + dt.timedelta(hours=rng.choice([-200, -30, -1, 2, 20, 90, 700, 9500]))
        out.append((i, 1 if i % 5 else rng.choice([2, 3, None]), begin, end, rng.choice(["EMERGENCY", "URGENT"])))
    return out


@pytest.fixture(scope="module")
def stays(spark, rows):
    return spark.createDataFrame(rows, "hadm_id long, subject_id long, admittime timestamp_ntz, dischtime timestamp_ntz, admission_type string").repartition(4)


def test_pairing_shuffles_the_stays_once(spark, stays, rows):
    paired = with_next_stay(stays)
    found = {r.hadm_id: (r.next_hadm_id, r.num_admissions) for r in paired.collect()}
    for stay, patient, begin, _, _ in rows:
        of_patient = sorted((b, i) for i, p, b, _, _ in rows if p == patient)
        later = [i for b, i in of_patient if (b, i) > (begin, stay)]
        assert found[stay] == (later[0] if later else None, len(of_patient))
    # The left side of the join, whose lines a colon marks, holds the whole stays.
    plan = with_next_stay(stays)._jdf.queryExecution().executedPlan().toString()
    whole = [line for line in plan.splitlines() if line.lstrip().startswith(":") and "Exchange hashpartitioning" in line]
    assert len(whole) == 1
