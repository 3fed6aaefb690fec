"""Boundary cases of the column rules and operators, on small rows built here.

All stays, patients and documents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from readmit.functions.ages import age_at_admission
from readmit.functions.categories import language_group, marital_group
from readmit.functions.display import risk_percent, risk_tier
from readmit.functions.times import parse_record_time
from readmit.operators import cohorts, episodes
from readmit.operators.comorbidity import comorbidity_means, comorbidity_means_zero_filled
from readmit.operators.rates import week_ending
from readmit.operators.sampling import with_split
from readmit.plans.worklist import worklist_page

ADM = ("row_id long, subject_id long, hadm_id long, admittime timestamp_ntz, dischtime timestamp_ntz, "
       "admission_type string, has_chartevents_data int, hospital_expire_flag int")


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_gap_counts_calendar_days(spark):
    rows = [(1, 7, 10, ts("2100-01-01 08:00"), ts("2100-01-05 23:59"), "EMERGENCY", 1, 0),
            (3, 7, 11, ts("2100-01-06 00:01"), ts("2100-01-08 10:00"), "EMERGENCY", 1, 0)]
    adm = spark.createDataFrame(rows, ADM)
    pairs = episodes.next_admission(adm).collect()
    assert [(r["disch_hadm_id"], r["admit_hadm_id"], r["days_until_readmission"]) for r in pairs] == [(10, 11, 1)]
    # Row ids 1 and 3 are not adjacent, so the historical pairing finds no next stay.
    adj = episodes.with_row_adjacent_stay(adm).filter(F.col("next_hadm_id").isNotNull()).count()
    assert adj == 0


def test_labels_at_horizon_edges(spark):
    gaps = spark.createDataFrame([(i, g) for i, g in enumerate([-1, 0, 1, 30, 31])], "hadm_id long, days_to_readmission int")
    got = [r["label"] for r in episodes.readmission_label(gaps, 30).orderBy("hadm_id").collect()]
    assert got == [0.0, 0.0, 1.0, 1.0, 0.0]


def test_ineligible_return_still_counts(spark):
    rows = [(1, 7, 10, ts("2100-01-01 08:00"), ts("2100-01-02 08:00"), "EMERGENCY", 1, 0),
            (2, 7, 11, ts("2100-01-12 08:00"), ts("2100-01-13 08:00"), "EMERGENCY", 0, 0)]
    gaps = episodes.readmission_gaps(spark.createDataFrame(rows, ADM).withColumn("ethnicity", F.lit(None).cast("string"))
                                     .withColumn("marital_status", F.lit(None).cast("string"))
                                     .withColumn("insurance", F.lit("Medicare")).withColumn("language", F.lit("ENGL")))
    got = gaps.collect()
    assert [(r["hadm_id"], r["days_to_readmission"], r["marital_status"]) for r in got] == [(10, 10, "UNKNOWN")]


def test_patient_with_most_stays_is_chained_across_months(spark):
    base = ts("2100-01-01 00:00")
    rows = []
    for i in range(60):
        start = base + dt.timedelta(hours=37 * i + (i % 5))
        rows.append((i, 99, 1000 + (i * 7) % 60, start, start + dt.timedelta(hours=30), "EMERGENCY", 1, 0))
    rows += [(100 + i, 5, 2000 + i, base + dt.timedelta(days=i), base + dt.timedelta(days=i, hours=2),
              "URGENT", 1, 0) for i in range(3)]
    adm = spark.createDataFrame(rows, ADM)
    plain = episodes.with_next_stay(adm).select("hadm_id", "next_hadm_id", "num_admissions").collect()
    split = episodes.with_next_stay(adm.repartition(7, "hadm_id")).select("hadm_id", "next_hadm_id", "num_admissions").collect()
    assert sorted(plain) == sorted(split)
    chain = {r["hadm_id"]: r["next_hadm_id"] for r in plain}
    by_time = [r[2] for r in sorted(rows[:60], key=lambda r: (r[3], r[2]))]
    assert [chain[i] for i in by_time] == [*by_time[1:], None]


def test_drg_means_skip_or_zero_fill(spark):
    drg = spark.createDataFrame([(1, 3, 4), (1, 3, 1), (1, None, 1)], "hadm_id long, drg_severity int, drg_mortality int")
    a = comorbidity_means(drg).first()
    z = comorbidity_means_zero_filled(drg).first()
    assert (a["avg_severity"], a["avg_mortality"]) == (3.0, 2.0)
    assert z["avg_drg_severity"] == 2.0


def test_ages_cap_and_old_birth_dates(spark):
    df = spark.createDataFrame(
        [(ts("2100-01-01 00:00"), ts("2189-01-01 00:00")), (ts("1800-01-01 00:00"), ts("2100-06-01 12:00")),
         (None, ts("2100-01-01 00:00"))], "dob timestamp_ntz, admittime timestamp_ntz")
    got = df.select(*[age_at_admission(F.col("dob"), F.col("admittime"), f).alias(f)
                      for f in ("training", "serving", "record")]).collect()
    assert got[0]["training"] == 89.1  # leap days push 89 calendar years past 89.05
    assert [got[1][f] for f in ("training", "serving", "record")] == [91.0, 91.0, 91.0]
    assert got[2]["training"] is None


def test_language_and_status_groups(spark):
    df = spark.createDataFrame([("EMERGENCY", "", ""), ("EMERGENCY", None, None), ("URGENT", "ENGL", "LIFE PARTNER"),
                                ("NEWBORN", " ENGL", "married")], "t string, lang string, status string")
    got = df.select(language_group(F.col("t"), F.col("lang")).alias("l"), marital_group(F.col("status")).alias("s")).collect()
    assert [(r["l"], r["s"]) for r in got] == [("unknown", "MARITAL-OTHER"), ("other", "MARITAL-UNKNOWN"),
                                              ("english", "MARITAL-OTHER"), ("newborn", "married")]


def test_record_time_forms(spark):
    df = spark.createDataFrame([("04/10/2190 3:54:00 PM",), ("1860-06-09 00:00:00.0",), ("null",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_record_time(F.col("t"))).collect()]
    assert got == [ts("2190-04-10 15:54:00"), ts("1860-06-09 00:00:00"), None, None]


def test_tiers_and_percent(spark):
    df = spark.createDataFrame([(0.25,), (0.5,), (0.75,), (0.8,), (None,), (float("nan"),), (0.55,), (2 / 15,)], "r double")
    got = df.select(risk_tier(F.col("r")).alias("t"), risk_percent(F.col("r")).alias("p")).collect()
    assert [r["t"] for r in got] == ["low", "borderline", "high", "critical", None, None, "high", "low"]
    assert got[6]["p"] == "55%" and got[7]["p"] == "14%" and got[4]["p"] is None


def test_age_bands_and_histograms(spark):
    df = spark.createDataFrame([(0.5,), (1.0,), (24.9,), (25.0,), (50.0,)], "age double")
    assert [r[0] for r in df.select(cohorts.age_band(F.col("age"))).collect()] == [None, "1-24", "1-24", "25-49", "50+"]
    cohort = spark.createDataFrame([(i, "50+", a, s, s) for i, (a, s) in enumerate([(50.0, 0.0), (55.0, 0.99), (60.0, 1.0),
                                                                                  (61.0, 4.0)])],
                                   "hadm_id long, age_band string, age double, avg_severity double, avg_mortality double")
    comorb = {(r["metric"], r["bin"]): r["rows"] for r in cohorts.comorbidity_histogram(cohort).collect()}
    assert [comorb[("severity", b)] for b in range(4)] == [2, 1, 0, 1]
    ages = cohorts.age_histogram(cohort.filter(F.col("age") <= 60)).orderBy("bin").collect()
    assert [(r["bin_start"], r["rows"]) for r in ages] == [(50.0, 1), (55.0, 2)]


def test_week_ends_on_sunday(spark):
    df = spark.createDataFrame([(ts("2015-09-06 10:00"),), (ts("2015-09-07 10:00"),)], "dischtime timestamp_ntz")
    assert [r[0] for r in df.select(week_ending("dischtime")).collect()] == [dt.date(2015, 9, 6), dt.date(2015, 9, 13)]


def test_pages_are_contiguous(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(31)], "hadm_id long, readmission_risk double")
    pages = [worklist_page(df, page=p).collect() for p in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [15, 15, 1, 0]
    assert sorted(r["hadm_id"] for p in pages for r in p) == list(range(31))


def test_split_ignores_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "hadm_id")
    a = with_split(df, seed=9).collect()
    b = with_split(df.repartition(13), seed=9).collect()
    assert sorted(a) == sorted(b)
    holdout = sum(1 for r in a if r["split"] == "holdout")
    assert abs(holdout - 500) < 4 * (5000 * 0.09) ** 0.5


def test_dense_index_numbers_every_row_once(spark):
    from readmit.operators.sampling import dense_index

    df = spark.range(1000).withColumnRenamed("id", "hadm_id")
    positions = sorted(r["position"] for r in dense_index(df, "hadm_id", buckets=7).collect())
    assert positions == list(range(1000))


def test_hot_patient_with_one_admission_time(spark):
    # Made-up stays: forty registrations of one patient in the same minute.
    at = ts("2100-03-01 10:00")
    rows = [(i, 42, 5000 + (i * 13) % 40, at, at + dt.timedelta(hours=1 + i % 3), "EMERGENCY", 1, 0) for i in range(40)]
    adm = spark.createDataFrame(rows, ADM)
    plain = episodes.with_next_stay(adm).select("hadm_id", "next_hadm_id", "num_admissions").collect()
    split = episodes.with_next_stay(adm.repartition(5)).select("hadm_id", "next_hadm_id", "num_admissions").collect()
    assert sorted(plain) == sorted(split)
    chain = {r["hadm_id"]: r["next_hadm_id"] for r in split}
    assert chain[5000] == 5001 and chain[5039] is None


def test_score_text(spark):
    from readmit.functions.display import score_text

    df = spark.createDataFrame([(2.333333,), (None,), (4.0,)], "s double")
    assert [r[0] for r in df.select(score_text(F.col("s"))).collect()] == ["2.33", None, "4.00"]


def test_equal_width_histogram_edges(spark):
    same = spark.createDataFrame([(40.0,), (40.0,), (None,)], "age double")
    rows = cohorts.equal_width_histogram(same, "age", 30).orderBy("bin").collect()
    assert len(rows) == 30 and rows[0]["rows"] == 2 and sum(r["rows"] for r in rows) == 2
    spread = spark.createDataFrame([(0.0,), (15.0,), (30.0,)], "age double")
    got = {r["bin"]: r["rows"] for r in cohorts.equal_width_histogram(spread, "age", 30).collect()}
    assert got[0] == 1 and got[15] == 1 and got[29] == 1 and sum(got.values()) == 3


def test_discharge_date_bounds_cover_whole_days(spark):
    from readmit.plans.worklist import filter_worklist

    df = spark.createDataFrame(
        [(1, 50.0, 0.3, ts("2100-05-01 00:00")), (2, 50.0, 0.3, ts("2100-05-03 15:00")),
         (3, 50.0, 0.3, ts("2100-05-04 00:00")), (4, None, 0.3, ts("2100-05-02 09:00"))],
        "hadm_id long, age double, readmission_risk double, dischtime timestamp_ntz")
    kept = filter_worklist(df, date_from="2100-05-01", date_to="2100-05-03").collect()
    assert sorted(r["hadm_id"] for r in kept) == [1, 2]
