"""Times, text files, bins and snapshots on small made-up rows."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from readmit.sources.documents import documents_with_wrong_count
from readmit.functions.times import format_record_time, parse_record_time
from readmit.operators import cohorts
from readmit.plans import stays, worklist
from readmit.sources import versioned
from tests.conftest import sf_dir


def test_short_minutes_and_partial_dates(spark):
    df = spark.createDataFrame([("4/10/2190 3:5:7 PM",), ("2190",), ("2190-04-10 15:05:07.0",), ("null",)], "t string")
    at = dt.datetime(2190, 4, 10, 15, 5, 7)
    assert [r[0] for r in df.select(parse_record_time(F.col("t"))).collect()] == [at, None, at, None]


def test_time_text_ignores_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2180, 3, 12, 2, 30),)], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(format_record_time(F.col("t"))).first()[0] == "2180-03-12 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_age_on_a_bin_edge_opens_the_next_bin(spark):
    df = spark.createDataFrame([("50+", 50.1), ("50+", 65.1), ("50+", 70.0)], "age_band string, age double")
    counts = {r["bin"]: r["rows"] for r in cohorts.age_histogram(df).collect()}
    assert counts == {0: 1, 1: 0, 2: 0, 3: 2}


def test_each_refresh_becomes_current(spark, scratch):
    base = f"{scratch}/store-{uuid.uuid4().hex}"
    newest = worklist.event_version(10**15, "d", 1)
    worklist.publish_snapshot(spark.range(1), base, newest)
    for rows in (3, 2):
        worklist.publish_snapshot(spark.range(rows), base)
        assert versioned.read_latest(spark, base).count() == rows


def test_monthly_volume_counts_every_stay_twice(spark):
    months = stays.monthly_admission_volume(spark, sf_dir("sf0.001"))
    n = spark.read.parquet(sf_dir("sf0.001") + "/admissions.parquet").count()
    assert months.agg(F.sum("admitted"), F.sum("discharged")).first() == (n, n)
    assert months.count() == months.select("month").distinct().count()


def test_documents_without_entries_are_flagged(spark):
    # Made-up documents: one declares five entries and lists none, one is right.
    bodies = [(1, '{"count": 5, "documents": []}'), (2, '{"count": 1, "documents": [{"hadm_id": 7, "patientInfo": {}}]}')]
    record_docs = spark.createDataFrame([(i, i, None, b) for i, b in bodies], "doc_id long, batch_id long, received_at timestamp_ntz, body string")
    assert [(r.doc_id, r.declared_count, r.entries) for r in documents_with_wrong_count(record_docs).collect()] == [(1, 5, 0)]
