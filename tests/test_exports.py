"""Loading pipe-delimited text exports."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from readmit.plans import loading
from readmit.sources.exports import scan_export

PATIENTS = "ROW_ID|SUBJECT_ID|GENDER|DOB|DOD|DOD_HOSP|DOD_SSN|EXPIRE_FLAG\n"
ADMISSIONS = (
    "ROW_ID|SUBJECT_ID|HADM_ID|ADMITTIME|DISCHTIME|DEATHTIME|ADMISSION_TYPE|ADMISSION_LOCATION|DISCHARGE_LOCATION|INSURANCE|LANGUAGE|RELIGION|"
    "MARITAL_STATUS|ETHNICITY|EDREGTIME|EDOUTTIME|DIAGNOSIS|HOSPITAL_EXPIRE_FLAG|HAS_IOEVENTS_DATA|HAS_CHARTEVENTS_DATA\n")


def stay(n, language, diagnosis, row=None):
    return f"{row or n}|10|{n}|4/10/2190 12:05:09 AM|04/12/2190 12:00:00 PM|null|URGENT|||Medicare|{language}||null| ASIAN |||{diagnosis}|0|1|1\n"


@pytest.fixture(scope="module")
def loaded(spark):
    # Made-up exports; the last lines of each are damaged on purpose.
    folder = tempfile.mkdtemp(prefix="exports-")
    lines = {
        "patients": PATIENTS + "1|10|M|4/10/2090 12:00:00 AM|null|null|null|0\n2|11||1860-06-09 00:00:00.0|||null|1\n3|12|F\n4|x|F|null|null|null|null|0\n5|13|F|2090-13-45 00:00:00|null|null|null|0\n",
        "admissions": ADMISSIONS + stay(1, "", '"A | B ""C""\n\\N\r\nd"') + stay(2, "null", "null") + stay(3, '""', "é\\") + stay(4, "ENGL", "X|Y"),
        "drg_codes": "ROW_ID|SUBJECT_ID|HADM_ID|DRG_TYPE|DRG_CODE|DESCRIPTION|DRG_SEVERITY|DRG_MORTALITY\n1|10|1|APR |007|null|2|null\n",
    }
    for name, text in lines.items():
        os.mkdir(os.path.join(folder, name))
        with open(os.path.join(folder, name, "part.psv"), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    base = tempfile.mkdtemp(prefix="loaded-")
    return loading.load_exports(spark, folder, base), base


def test_values_keep_their_text_and_types(loaded):
    stays = {r.hadm_id: r for r in loaded[0]["admissions"].collect()}
    assert sorted(stays) == [1, 2, 3]
    assert stays[1].diagnosis == 'A | B "C"\n\\N\r\nd' and stays[2].diagnosis is None and stays[3].diagnosis == "é\\"
    assert [stays[i].language for i in (1, 2, 3)] == ["", None, ""]
    assert stays[1].marital_status is None and stays[1].religion is None and stays[1].ethnicity == " ASIAN "
    assert stays[1].admittime == dt.datetime(2190, 4, 10, 0, 5, 9) and stays[1].dischtime == dt.datetime(2190, 4, 12, 12)
    code = loaded[0]["drg_codes"].first()
    assert (code.drg_type, code.drg_code, code.description, code.drg_severity) == ("APR ", "007", None, 2)


def test_missing_values_and_old_times(loaded):
    people = {r.subject_id: r for r in loaded[0]["patients"].collect()}
    assert sorted(people) == [10, 11]
    assert people[11].gender is None and people[11].dob == dt.datetime(1860, 6, 9) and people[11].dod is None


def test_lines_that_do_not_fit_are_set_aside(spark, loaded):
    bad = [r.unreadable for r in loading.unreadable_lines(spark, loaded[1], "patients").collect()]
    assert sorted(line.split("|")[0] for line in bad) == ["3", "4", "5"]
    assert loading.unreadable_lines(spark, loaded[1], "admissions").count() == 1
    assert loading.unreadable_lines(spark, loaded[1], "drg_codes").count() == 0


def test_stays_take_their_patients_columns(loaded):
    rows = loading.stays_with_patients(loaded[0]["admissions"], loaded[0]["patients"]).collect()
    assert len(rows) == 3 and {(r.gender, r.dob) for r in rows} == {("M", dt.datetime(2090, 4, 10))}


def test_every_time_column_shares_one_parsing_step(spark, capsys):
    folder = tempfile.mkdtemp(prefix="exports-")
    with open(os.path.join(folder, "part.psv"), "w", encoding="utf-8") as out:
        out.write(PATIENTS + "1|10|M|4/10/2090 12:00:00 AM|12/1/2150 1:02:03 PM|null|1860-06-09 00:00:00.0|0\n")
    rows = scan_export(spark, folder, "patients")
    rows.explain()
    assert 0 < capsys.readouterr().out.count("RLIKE") <= 2  # one pattern for each text form
    row = rows.first()
    assert (row.dob, row.dod, row.dod_hosp, row.dod_ssn) == (dt.datetime(2090, 4, 10), dt.datetime(2150, 12, 1, 13, 2, 3), None, dt.datetime(1860, 6, 9))
