"""Loading raw tables: rows with null or repeated keys are quarantined, the rest written unchanged."""

from __future__ import annotations

import datetime as dt
import tempfile

from readmit.plans.loading import clean_table, load_hospital_tables, quarantined_rows
from readmit.session import dataset_tag, work_path
from readmit.sources import versioned
from readmit.sources.tables import ADMISSIONS, DRG_CODES, PATIENTS


def _write(spark, folder, name, schema, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_null_and_repeated_keys_are_quarantined(spark):
    # Made-up tables: stay 11 appears twice, one stay has no id, patient 5 appears twice.
    folder = tempfile.mkdtemp(prefix="raw-")
    t = dt.datetime(2100, 1, 1)
    base = [None] * 20

    def adm(row_id, hadm):
        r = list(base)
        r[0], r[1], r[2], r[3], r[4], r[6], r[8], r[10] = row_id, 1, hadm, t, t, "EMERGENCY", "HOME", ""
        r[17], r[18], r[19] = 0, 1, 1
        return tuple(r)

    _write(spark, folder, "admissions", ADMISSIONS, [adm(1, 10), adm(2, 11), adm(3, 11), adm(4, None)])
    _write(spark, folder, "patients", PATIENTS, [(1, 5, "F", t, None, None, None, 0), (2, 5, "F", t, None, None, None, 0),
                                                 (3, 6, None, None, None, None, None, 1)])
    _write(spark, folder, "drg_codes", DRG_CODES, [(1, 1, 10, "MS", "001", None, None, None)])
    summary = {r["table_name"]: (r["rows_read"], r["rows_written"], r["rows_quarantined"])
               for r in load_hospital_tables(spark, folder).collect()}
    assert summary == {"admissions": (4, 1, 3), "patients": (3, 1, 2), "drg_codes": (1, 1, 0)}
    base_dir = work_path(spark, "loaded", dataset_tag(folder))
    version = versioned.latest_version(spark, f"{base_dir}/admissions")
    clean = clean_table(spark, base_dir, "admissions", version).collect()
    assert [r["hadm_id"] for r in clean] == [10] and clean[0]["language"] == ""
    assert sorted(r["row_id"] for r in quarantined_rows(spark, base_dir, "admissions", version).collect()) == [2, 3, 4]
