"""The discharge worklist: record documents, the published snapshot and the dashboard queries.

The snapshot is a versioned table (see :mod:`readmit.sources.versioned`)
below ``worklist/<tag>`` in the shared checkpoint folder.  Publishing writes
a new version folder and then commits it, so readers see either the old or
the new snapshot whole.  Versions are named by the source event time
(document arrival, or batch request time), so an older document arriving
late never replaces a newer snapshot.

Dashboard queries (filters, sort, pages, top-k) run on the snapshot and
return small tables; sorts with a limit plan as distributed top-k.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readmit.functions import display
from readmit.model.metrics import auc_roc
from readmit.operators.episodes import gap_days, with_next_stay
from readmit.session import dataset_tag, work_path
from readmit.sources import documents as docs
from readmit.sources import versioned
from readmit.plans.sql_fragments import GAPPED_STAYS_CTE
from readmit.sources.tables import read_table

log = logging.getLogger(__name__)

PAGE_ROWS = 15
SNAPSHOT_COLUMNS = ["hadm_id", "subject_id", "admittime", "dischtime", "dob", "age", "readmission_risk"]
_KEY_OFFSET = 1 << 62  # keeps event-time version keys positive for any date


def worklist_store(spark: SparkSession, source_dir: str) -> str:
    return work_path(spark, "worklist", dataset_tag(source_dir))


def event_version(ts_micros: int, kind: str, ident: int) -> str:
    """Version name ordered by event time, then by the source id."""
    return versioned.new_version(_KEY_OFFSET + ts_micros, f"{kind}{ident:020d}")


def publish_snapshot(records: DataFrame, base: str, version: str | None = None) -> tuple[DataFrame, int]:
    """Publish ``records`` as the current snapshot; returns (snapshot, rows).

    Without a version the snapshot follows whatever is current, so an explicit
    refresh always wins and a repeated one stores new scores.  A stream names
    versions by arrival time instead; one that is committed is not rewritten.
    """
    spark = records.sparkSession
    if version is None:
        latest = versioned.latest_version(spark, base)
        version = versioned.new_version(None if latest is None else int(latest.split("-")[0]) + 1)
    done = versioned.commit_entry(spark, base, version)
    if done is not None:
        rows = int(done["rows"])
    else:
        _, rows = versioned.publish(records, base, version, note="worklist")
    log.info("worklist snapshot %s holds %d rows", version, rows)
    return spark.read.parquet(f"{base}/{version}"), rows


def _latest_doc(record_docs: DataFrame) -> tuple | None:
    """(received_at, doc_id) of the newest document; two scalars reach the driver."""
    row = record_docs.agg(F.max(F.struct("received_at", "doc_id")).alias("k")).first()
    return None if row is None or row["k"] is None else (row["k"]["received_at"], row["k"]["doc_id"])


def epoch_micros(ts: datetime.datetime) -> int:
    """Microseconds from 1970-01-01 to a wall-clock timestamp, for version names."""
    delta = ts - datetime.datetime(1970, 1, 1)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def snapshot_records(record_docs: DataFrame, doc_id: int) -> DataFrame:
    """The worklist records of one document (a re-sent copy adds nothing)."""
    one = record_docs.filter(F.col("doc_id") == F.lit(doc_id)).limit(1)
    return docs.entries(one).select("hadm_id", *docs.record_fields()).select(*docs.RECORD_COLUMNS)


def refresh_worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the worklist snapshot with the records of the newest received document."""
    record_docs = read_table(spark, source_dir, "record_docs")
    latest = _latest_doc(record_docs)
    base = worklist_store(spark, source_dir)
    if latest is None:
        return spark.createDataFrame([], snapshot_schema())
    snapshot, _ = publish_snapshot(snapshot_records(record_docs, latest[1]), base)
    return snapshot.select(*docs.RECORD_COLUMNS)


def snapshot_schema() -> str:
    return (
        "hadm_id long, subject_id long, admission_type string, diagnosis string, insurance string, "
        "ethnicity string, language string, marital_status string, gender string, admittime timestamp_ntz, "
        "dischtime timestamp_ntz, dob timestamp_ntz, age double, readmission_risk double"
    )


def read_snapshot(spark: SparkSession, source_dir: str) -> tuple[DataFrame | None, int]:
    """The newest committed worklist snapshot and its row count (from the commit marker), or (None, 0)."""
    base = worklist_store(spark, source_dir)
    version = versioned.latest_version(spark, base)
    if version is None:
        return None, 0
    entry = versioned.commit_entry(spark, base, version)
    return spark.read.parquet(f"{base}/{version}"), int(entry["rows"] or 0)


def current_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The snapshot a refresh from the record documents publishes (refreshing if needed)."""
    return refresh_worklist(spark, source_dir)


# --- dashboard filters, sort and pages ----------------------------------------

def filter_worklist(
    snapshot: DataFrame,
    min_age: float = 0.0,
    max_age: float = 120.0,
    level: str = "all",
    date_from: str | None = None,
    date_to: str | None = None,
) -> DataFrame:
    """Age range (inclusive, null ages fail), risk tier, and whole-day discharge date bounds."""
    out = snapshot.filter(F.col("age").between(F.lit(float(min_age)), F.lit(float(max_age))))
    bounds = display.tier_bounds(level)
    if bounds is not None:
        lower, upper = bounds
        risk = F.col("readmission_risk")
        cond = risk.isNotNull() & ~F.isnan(risk)
        if lower is not None:
            cond = cond & (risk > F.lit(lower))
        if upper is not None:
            cond = cond & (risk <= F.lit(upper))
        out = out.filter(cond)
    if date_from:
        out = out.filter(F.col("dischtime") >= F.to_date(F.lit(date_from)).cast("timestamp_ntz"))
    if date_to:
        out = out.filter(F.col("dischtime") < F.date_add(F.to_date(F.lit(date_to)), 1).cast("timestamp_ntz"))
    return out


def _sort_keys(sort: str, descending: bool) -> list[Column]:
    if sort not in ("readmission_risk", "age"):
        raise ValueError(f"cannot sort by {sort!r}")
    key = F.col(sort).desc_nulls_last() if descending else F.col(sort).asc_nulls_last()
    return [key, F.col("hadm_id").asc()]


def worklist_page(rows: DataFrame, sort: str = "readmission_risk", descending: bool = True,
                  page: int = 1, page_rows: int = PAGE_ROWS) -> DataFrame:
    """Rows at positions ``page_rows*(page-1)+1 .. page_rows*page`` of the sorted worklist."""
    if page < 1:
        raise ValueError("pages are counted from 1")
    keys = _sort_keys(sort, descending)
    start = (page - 1) * page_rows
    top = rows.orderBy(*keys).offset(start).limit(page_rows)
    position = (F.row_number().over(Window.orderBy(*keys)) + F.lit(start)).cast("int")
    return top.withColumn("position", position)


def query_worklist(
    spark: SparkSession, source_dir: str, min_age: float = 0.0, max_age: float = 120.0, level: str = "all",
    date_from: str | None = None, date_to: str | None = None, sort: str = "readmission_risk",
    descending: bool = True, page: int = 1,
) -> DataFrame:
    """Filter, sort and page the worklist snapshot, as the dashboard does."""
    snap = current_snapshot(spark, source_dir)
    rows = filter_worklist(snap, min_age, max_age, level, date_from, date_to)
    paged = worklist_page(rows, sort, descending, page)
    return paged.select(
        "position", "hadm_id", "age", "readmission_risk",
        display.risk_tier(F.col("readmission_risk")).alias("risk_tier"), "dischtime",
    )


def worklist_page_count(
    spark: SparkSession, source_dir: str, min_age: float = 0.0, max_age: float = 120.0, level: str = "all",
    date_from: str | None = None, date_to: str | None = None, page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Rows left after the filters and the number of pages they fill."""
    rows = filter_worklist(current_snapshot(spark, source_dir), min_age, max_age, level, date_from, date_to)
    return rows.agg(F.count(F.lit(1)).alias("total")).select(
        "total", F.ceil(F.col("total") / F.lit(float(page_rows))).cast("long").alias("pages")
    )


def worklist_top_risk(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` highest-risk discharges (null risks left out), ties by ``hadm_id``."""
    snap = current_snapshot(spark, source_dir).filter(F.col("readmission_risk").isNotNull())
    keys = [F.col("readmission_risk").desc(), F.col("hadm_id").asc()]
    top = snap.orderBy(*keys).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*keys)).cast("int").alias("position"), "hadm_id", "readmission_risk", "age"
    )


def admission_lookup(spark: SparkSession, source_dir: str, hadm_id: int | None = None) -> DataFrame:
    """The snapshot record of one stay (by default the stay with the smallest id)."""
    snap = current_snapshot(spark, source_dir)
    if hadm_id is None:
        first = snap.agg(F.min("hadm_id").alias("h")).first()
        hadm_id = first["h"] if first else None
    if hadm_id is None:
        return snap.select(*SNAPSHOT_COLUMNS).limit(0)
    return snap.filter(F.col("hadm_id") == F.lit(hadm_id)).select(*SNAPSHOT_COLUMNS)


def worklist_display_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk tier, tier colour, whole-percent risk and date-only text for every snapshot row."""
    snap = current_snapshot(spark, source_dir)
    risk = F.col("readmission_risk")
    return snap.select(
        "hadm_id",
        display.risk_tier(risk).alias("risk_tier"),
        display.risk_colour(risk).alias("colour"),
        display.risk_percent(risk).alias("risk_percent"),
        display.date_text(F.col("admittime")).alias("admit_date"),
        display.date_text(F.col("dischtime")).alias("disch_date"),
        display.date_text(F.col("dob")).alias("birth_date"),
    )


# --- documents ---------------------------------------------------------------------

def flatten_record_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document entry as a typed row, stored as a table.

    Documents whose declared count differs from their number of entries,
    those without entries included, are stored as a table of their own
    (``mismatched_documents``).
    """
    record_docs = read_table(spark, source_dir, "record_docs")
    tag = dataset_tag(source_dir)
    flat = docs.flatten(record_docs).select(
        "doc_id", "batch_id", "received_at", "hadm_id", "subject_id", *docs.STRING_FIELDS,
        "admittime", "dischtime", "dob", "readmission_risk", F.col("declared_count").cast("long"),
    )
    base = work_path(spark, "record_history_batch", tag)
    version, _ = versioned.publish(flat, base)
    versioned.publish(docs.documents_with_wrong_count(record_docs), work_path(spark, "record_count_mismatches", tag))
    return spark.read.parquet(f"{base}/{version}")


def mismatched_documents(spark: SparkSession, source_dir: str) -> DataFrame | None:
    """Documents that ``flatten_record_docs`` flagged: doc_id, batch_id, received_at, declared_count, entries."""
    return versioned.read_latest(spark, work_path(spark, "record_count_mismatches", dataset_tag(source_dir)))


def risk_score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the JSON map from stay id to ``{"readmissionRisk": r}``, as the scorer replies."""
    record_docs = read_table(spark, source_dir, "record_docs").dropDuplicates(["doc_id"])
    env = docs.parsed(record_docs)
    items = F.filter(F.coalesce(F.col("env.documents"), F.array()), lambda e: e["hadm_id"].isNotNull())
    ids = F.transform(items, lambda e: e["hadm_id"])
    # Keep the first entry of a stay id listed twice, so map keys are unique.
    firsts = F.filter(items, lambda e, i: ~F.array_contains(F.slice(ids, 1, i), e["hadm_id"]))
    pairs = F.transform(firsts, lambda e: F.struct(
        e["hadm_id"].cast("string").alias("key"),
        F.struct(e["patientInfo"]["readmissionRisk"].alias("readmissionRisk")).alias("value"),
    ))
    return env.select(
        "doc_id",
        F.size(firsts).cast("int").alias("stays"),
        F.to_json(F.map_from_entries(pairs), {"ignoreNullFields": "false"}).alias("body"),
    )


def risk_score_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well served scores rank the stays that were readmitted within 30 days."""
    record_docs = read_table(spark, source_dir, "record_docs")
    admissions = read_table(spark, source_dir, "admissions")
    e = docs.entries(record_docs).filter(F.col("hadm_id").isNotNull())
    latest = e.groupBy("hadm_id").agg(
        F.max_by(F.col("info.readmissionRisk"), F.struct("received_at", "doc_id")).alias("risk")
    ).filter(F.col("risk").isNotNull())
    paired = with_next_stay(admissions.select("subject_id", "hadm_id", "admittime", "dischtime"))
    outcome = paired.select(
        "hadm_id", F.when(gap_days(paired).between(1, 30), F.lit(1)).otherwise(F.lit(0)).alias("readmitted")
    )
    scored = latest.join(outcome, "hadm_id", "inner")
    auc = auc_roc(scored, "risk", "readmitted")
    return spark.createDataFrame([(auc["rows"], auc["positives"], auc["auc"])], "scored long, positives long, auc double")


# --- check SQL for the tests (DuckDB over the raw tables) ------------------------------

_INFO_TYPE = (
    '[{"hadm_id": "BIGINT", "patientInfo": {"subject_id": "BIGINT", "admission_type": "VARCHAR", '
    '"diagnosis": "VARCHAR", "insurance": "VARCHAR", "ethnicity": "VARCHAR", "language": "VARCHAR", '
    '"marital_status": "VARCHAR", "gender": "VARCHAR", "admittime": "VARCHAR", "dischtime": "VARCHAR", '
    '"dob": "VARCHAR", "readmissionRisk": "DOUBLE"}}]'
)


def _time_sql(t: str) -> str:
    return (f"CASE WHEN contains({t}, '/') THEN try_strptime({t}, '%m/%d/%Y %I:%M:%S %p') "
            f"ELSE try_cast({t} AS TIMESTAMP) END")


_AGE_SQL = ("CASE WHEN round_even(CAST(epoch(admittime) - epoch(dob) AS DOUBLE) / 31536000.0, 0) > 200 THEN 91.0 "
            "ELSE round_even(CAST(epoch(admittime) - epoch(dob) AS DOUBLE) / 31536000.0, 0) END")

_FLAT_CTE = """
e AS (
  SELECT doc_id, batch_id, received_at, CAST(json_extract(body, '$.count') AS BIGINT) AS declared_count,
         unnest(from_json(json_extract(body, '$.documents'), '""" + _INFO_TYPE + """')) AS x
  FROM record_docs
),
f AS (
  SELECT DISTINCT doc_id, batch_id, received_at, x.hadm_id AS hadm_id, x.patientInfo.subject_id AS subject_id,
         x.patientInfo.admission_type AS admission_type, x.patientInfo.diagnosis AS diagnosis,
         x.patientInfo.insurance AS insurance, x.patientInfo.ethnicity AS ethnicity, x.patientInfo.language AS language,
         x.patientInfo.marital_status AS marital_status, x.patientInfo.gender AS gender,
         """ + _time_sql("x.patientInfo.admittime") + """ AS admittime,
         """ + _time_sql("x.patientInfo.dischtime") + """ AS dischtime,
         """ + _time_sql("x.patientInfo.dob") + """ AS dob,
         x.patientInfo.readmissionRisk AS readmission_risk, declared_count
  FROM e
)"""

FLATTEN_RECORD_DOCS_SQL = f"WITH {_FLAT_CTE} SELECT * FROM f"

_SNAPSHOT_CTE = _FLAT_CTE + """,
latest AS (SELECT doc_id FROM record_docs ORDER BY received_at DESC, doc_id DESC LIMIT 1),
snap AS (
  SELECT hadm_id, subject_id, admission_type, diagnosis, insurance, ethnicity, language, marital_status, gender,
         admittime, dischtime, dob, CAST(""" + _AGE_SQL + """ AS DOUBLE) AS age, readmission_risk
  FROM f WHERE doc_id = (SELECT doc_id FROM latest)
)"""

REFRESH_WORKLIST_SQL = f"WITH {_SNAPSHOT_CTE} SELECT * FROM snap"

_TIER_SQL = """CASE WHEN readmission_risk IS NULL OR isnan(readmission_risk) THEN NULL
  WHEN readmission_risk <= 0.25 THEN 'low' WHEN readmission_risk <= 0.5 THEN 'borderline'
  WHEN readmission_risk <= 0.75 THEN 'high' ELSE 'critical' END"""

QUERY_WORKLIST_SQL = f"""
WITH {_SNAPSHOT_CTE},
q AS (SELECT *, row_number() OVER (ORDER BY readmission_risk DESC NULLS LAST, hadm_id) AS position
      FROM snap WHERE age BETWEEN 0 AND 120)
SELECT CAST(position AS INTEGER) AS position, hadm_id, age, readmission_risk, {_TIER_SQL} AS risk_tier, dischtime
FROM q WHERE position <= 15
"""

WORKLIST_PAGE_COUNT_SQL = f"""
WITH {_SNAPSHOT_CTE}
SELECT CAST(count(*) AS BIGINT) AS total, CAST(ceil(count(*) / 15.0) AS BIGINT) AS pages
FROM snap WHERE age BETWEEN 0 AND 120
"""

WORKLIST_TOP_RISK_SQL = f"""
WITH {_SNAPSHOT_CTE}
SELECT CAST(row_number() OVER (ORDER BY readmission_risk DESC, hadm_id) AS INTEGER) AS position,
       hadm_id, readmission_risk, age
FROM snap WHERE readmission_risk IS NOT NULL ORDER BY readmission_risk DESC, hadm_id LIMIT 15
"""

ADMISSION_LOOKUP_SQL = f"""
WITH {_SNAPSHOT_CTE}
SELECT hadm_id, subject_id, admittime, dischtime, dob, age, readmission_risk FROM snap
WHERE hadm_id = (SELECT min(hadm_id) FROM snap)
"""

WORKLIST_DISPLAY_COLUMNS_SQL = f"""
WITH {_SNAPSHOT_CTE}
SELECT hadm_id, {_TIER_SQL} AS risk_tier,
       CASE WHEN readmission_risk IS NULL OR isnan(readmission_risk) THEN NULL
            WHEN readmission_risk <= 0.25 THEN '#5CB85C' WHEN readmission_risk <= 0.5 THEN '#F7D83D'
            WHEN readmission_risk <= 0.75 THEN '#F9A15A' ELSE '#FC4133' END AS colour,
       CASE WHEN readmission_risk IS NULL OR isnan(readmission_risk) THEN NULL
            ELSE CAST(CAST(ceil(round(readmission_risk * 100, 9)) AS BIGINT) AS VARCHAR) || '%' END AS risk_percent,
       strftime(admittime, '%Y-%m-%d') AS admit_date, strftime(dischtime, '%Y-%m-%d') AS disch_date,
       strftime(dob, '%Y-%m-%d') AS birth_date
FROM snap
"""

RISK_SCORE_AUC_SQL = f"""
WITH {_FLAT_CTE}, {GAPPED_STAYS_CTE},
ranked AS (SELECT hadm_id, readmission_risk,
                  row_number() OVER (PARTITION BY hadm_id ORDER BY received_at DESC, doc_id DESC) AS rn
           FROM f WHERE hadm_id IS NOT NULL),
s AS (SELECT r.hadm_id, r.readmission_risk AS risk,
             CASE WHEN g.days_to_readmission BETWEEN 1 AND 30 AND g.next_hadm_id IS NOT NULL THEN 1 ELSE 0 END AS y
      FROM ranked r JOIN gapped g ON g.hadm_id = r.hadm_id WHERE r.rn = 1 AND r.readmission_risk IS NOT NULL),
per AS (SELECT risk, count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS n FROM s GROUP BY risk),
cum AS (SELECT *, sum(n) OVER (ORDER BY risk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_n FROM per)
SELECT CAST(sum(p) + sum(n) AS BIGINT) AS scored, CAST(sum(p) AS BIGINT) AS positives,
       CASE WHEN sum(p) = 0 OR sum(n) = 0 THEN NULL
            ELSE CAST(sum(p * (cum_n - n / 2.0)) AS DOUBLE) / (sum(p) * sum(n)) END AS auc
FROM cum
"""
