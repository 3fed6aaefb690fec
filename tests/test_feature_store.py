"""The store of stay features through several extracts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from readmit.plans import feature_store
from readmit.sources.tables import ADMISSIONS, DRG_CODES, PATIENTS


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


@pytest.fixture(scope="module")
def extracts(spark):
    time = dt.datetime(2150, 3, 1)
    stay = lambda i: {"row_id": i, "hadm_id": i, "subject_id": i % 3, "admittime": time, "dischtime": time, "admission_type": "URGENT"}
    people = table(spark, PATIENTS, [{"row_id": i, "subject_id": i, "gender": "F", "dob": dt.datetime(2100, 1, 1)} for i in range(2)])
    code = lambda i, severity: {"row_id": i, "subject_id": 0, "hadm_id": i, "drg_severity": severity, "drg_mortality": 1}
    first = (table(spark, ADMISSIONS, map(stay, range(8))), people, table(spark, DRG_CODES, [code(i, 2) for i in range(6)]))
    later = (table(spark, ADMISSIONS, map(stay, range(1, 10))), people, table(spark, DRG_CODES, [code(i, 2 + (i == 4)) for i in range(7)]))
    return first, later


def test_updates_write_only_what_changed(spark, extracts, monkeypatch):
    base = f"{tempfile.mkdtemp(prefix='features-')}/store"
    changes = lambda tables: {r.hadm_id: r.change for r in feature_store.update_features(spark, base, *tables).collect()}
    assert set(changes(extracts[0]).values()) == {"new"}
    second = changes(extracts[1])
    assert second == {i: "new" if i > 7 else "changed" if i in (4, 6) else "same" for i in range(1, 10)}
    newest = feature_store._versions(spark, base)[-1]
    assert sorted(r.hadm_id for r in spark.read.parquet(f"{base}/{newest}").collect()) == [0, 4, 6, 8, 9]
    assert set(changes(extracts[1]).values()) == {"same"}

    held = sorted(feature_store.stored_features(spark, base).collect())
    monkeypatch.setattr(feature_store, "MOST_VERSIONS", 2)
    assert set(changes(extracts[1]).values()) == {"same"}
    assert len(feature_store._versions(spark, base)) == 1
    once = f"{base}-at-once"
    feature_store.update_features(spark, once, *extracts[1])
    assert sorted(feature_store.stored_features(spark, base).collect()) == sorted(feature_store.stored_features(spark, once).collect()) == held
