"""Properties on generated stays: pairing equals a brute force under any partitioning and skew split.

The stays are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from readmit.operators import episodes

ADM = ("row_id long, subject_id long, hadm_id long, admittime timestamp_ntz, dischtime timestamp_ntz, "
       "admission_type string, has_chartevents_data int, hospital_expire_flag int")
BASE = dt.datetime(2100, 1, 1)

stay = st.tuples(
    st.sampled_from([1, 1, 1, 1, 2, 3, 4]),           # patient 1 holds most stays
    st.integers(0, 40),                                # admission day
    st.integers(0, 3),                                 # admission hour (ties are common)
    st.integers(-1, 20),                               # length in days (negative: ends before it starts)
)


def _brute(rows):
    by_patient = {}
    for r in rows:
        by_patient.setdefault(r[1], []).append(r)
    out = {}
    for stays in by_patient.values():
        stays.sort(key=lambda r: (r[3], r[2]))
        for a, b in zip(stays, stays[1:] + [None]):
            gap = None if b is None else (b[3].date() - a[4].date()).days
            out[a[2]] = (None if b is None else b[2], gap, len(stays))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(stay, min_size=1, max_size=40))
def test_next_stay_matches_brute_force(spark, stays):
    rows = []
    for i, (subject, day, hour, length) in enumerate(stays):
        start = BASE + dt.timedelta(days=day, hours=hour)
        rows.append((i, subject, 1000 - i, start, start + dt.timedelta(days=length), "EMERGENCY", 1, 0))
    adm = spark.createDataFrame(rows, ADM)
    want = _brute(rows)
    for frame in (adm, adm.repartition(5)):
        got = {
            r["hadm_id"]: (r["next_hadm_id"], r["days_to_readmission"] if r["next_hadm_id"] is not None else None,
                           r["num_admissions"])
            for r in episodes.with_gap(frame).collect()
        }
        assert got == want
