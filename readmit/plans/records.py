"""Discharge batches: batch summaries, display records, scores, cohort placement and JSON export.

A discharge batch is a list of stay ids sent for scoring; ids can repeat
within a batch or name no known stay.  Batches are first reduced to their
distinct (batch_id, hadm_id) pairs with map-side aggregation, so a stay
drawn many times adds no work downstream.  Per-stay work (features, scores,
DRG means) is done once per distinct stay and joined back by ``hadm_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmit.functions.ages import age_at_admission
from readmit.functions.times import format_record_time
from readmit.operators import cohorts as _cohorts
from readmit.operators.comorbidity import comorbidity_means, comorbidity_means_zero_filled
from readmit.operators.patients import one_row_per_patient
from readmit.operators.sampling import sample_with_replacement
from readmit.plans import modelling
from readmit.plans.model_jobs import score_admissions, score_batches
from readmit.functions.display import score_text
from readmit.plans.worklist import publish_snapshot, read_snapshot, refresh_worklist, worklist_store
from readmit.sources.tables import read_table

ADMISSION_FIELDS = ["subject_id", "admission_type", "diagnosis", "insurance", "ethnicity", "language",
                    "marital_status", "admittime", "dischtime"]
RECORD_COLUMNS = ["batch_id", "hadm_id", "subject_id", "admission_type", "diagnosis", "insurance", "ethnicity",
                  "language", "marital_status", "gender", "admittime", "dischtime", "dob", "avg_drg_severity",
                  "avg_drg_mortality", "age"]
SAMPLE_SEED = 11
SAMPLE_DRAWS = 100


def _pairs(batches: DataFrame) -> DataFrame:
    return batches.filter(F.col("hadm_id").isNotNull()).select("batch_id", "hadm_id").distinct()


def batch_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch: draws, null ids, unknown ids and distinct known stays."""
    batches = read_table(spark, source_dir, "discharge_batches")
    admissions = read_table(spark, source_dir, "admissions")
    per_id = batches.groupBy("batch_id", "hadm_id").agg(
        F.count(F.lit(1)).alias("_draws"), F.min("requested_at").alias("_req")
    )
    # Known ids among the batch ids: an inner join lets Spark broadcast the
    # (small) batch side instead of shuffling every stay id.
    batch_ids = per_id.select("hadm_id").filter(F.col("hadm_id").isNotNull()).distinct()
    known_ids = batch_ids.join(admissions.select("hadm_id"), "hadm_id").distinct().withColumn("_known", F.lit(True))
    tagged = per_id.join(known_ids, "hadm_id", "left")
    known = F.col("_known").isNotNull()
    return tagged.groupBy("batch_id").agg(
        F.min("_req").alias("requested_at"),
        F.sum("_draws").cast("long").alias("draws"),
        F.sum(F.when(F.col("hadm_id").isNull(), F.col("_draws")).otherwise(F.lit(0))).cast("long").alias("null_ids"),
        F.sum(F.when(F.col("hadm_id").isNotNull() & ~known, F.col("_draws")).otherwise(F.lit(0))).cast("long")
        .alias("unknown_ids"),
        F.count_if(known).cast("long").alias("distinct_stays"),
    )


BATCH_STAYS_SQL = """
SELECT b.batch_id, min(b.requested_at) AS requested_at, CAST(count(*) AS BIGINT) AS draws,
       CAST(count(*) FILTER (WHERE b.hadm_id IS NULL) AS BIGINT) AS null_ids,
       CAST(count(*) FILTER (WHERE b.hadm_id IS NOT NULL AND a.hadm_id IS NULL) AS BIGINT) AS unknown_ids,
       CAST(count(DISTINCT a.hadm_id) AS BIGINT) AS distinct_stays
FROM discharge_batches b LEFT JOIN (SELECT DISTINCT hadm_id FROM admissions) a ON a.hadm_id = b.hadm_id
GROUP BY b.batch_id
"""


def records_for(pairs: DataFrame, admissions: DataFrame, patients: DataFrame, drg_codes: DataFrame) -> DataFrame:
    """Display records of known (batch_id, hadm_id) pairs: admission fields, demographics,
    zero-filled DRG means (null without DRG rows) and whole-year age."""
    stays = admissions.select("hadm_id", *ADMISSION_FIELDS).join(pairs, "hadm_id", "inner")
    stay_ids = pairs.select("hadm_id").distinct()
    means = comorbidity_means_zero_filled(drg_codes.join(stay_ids, "hadm_id", "left_semi"))
    people = one_row_per_patient(patients, ["gender", "dob"])
    rec = stays.join(people, "subject_id", "left").join(means, "hadm_id", "left")
    return rec.withColumn("age", age_at_admission(F.col("dob"), F.col("admittime"), "record")).select(*RECORD_COLUMNS)


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return records_for(
        _pairs(read_table(spark, source_dir, "discharge_batches")),
        read_table(spark, source_dir, "admissions"),
        read_table(spark, source_dir, "patients"),
        read_table(spark, source_dir, "drg_codes"),
    )


def patient_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The display record of every known stay named in each discharge batch."""
    return _records(spark, source_dir)


_PATIENT_ONE_ROW = """(SELECT subject_id, arg_min(gender, row_id) AS gender, arg_min(dob, row_id) AS dob
  FROM patients WHERE subject_id IS NOT NULL GROUP BY subject_id)"""

_RECORDS_CTE = f"""
pairs AS (SELECT DISTINCT batch_id, hadm_id FROM discharge_batches WHERE hadm_id IS NOT NULL),
z AS (SELECT hadm_id, CAST(avg(COALESCE(drg_severity, 0)) AS DOUBLE) AS avg_drg_severity,
             CAST(avg(COALESCE(drg_mortality, 0)) AS DOUBLE) AS avg_drg_mortality FROM drg_codes GROUP BY hadm_id),
records AS (
  SELECT b.batch_id, a.hadm_id, a.subject_id, a.admission_type, a.diagnosis, a.insurance, a.ethnicity, a.language,
         a.marital_status, p.gender, a.admittime, a.dischtime, p.dob, z.avg_drg_severity, z.avg_drg_mortality,
         CAST(CASE WHEN round_even(CAST(epoch(a.admittime) - epoch(p.dob) AS DOUBLE) / 31536000.0, 0) > 200 THEN 91.0
              ELSE round_even(CAST(epoch(a.admittime) - epoch(p.dob) AS DOUBLE) / 31536000.0, 0) END AS DOUBLE) AS age
  FROM pairs b JOIN admissions a ON a.hadm_id = b.hadm_id
  LEFT JOIN {_PATIENT_ONE_ROW} p ON p.subject_id = a.subject_id
  LEFT JOIN z ON z.hadm_id = a.hadm_id
)"""

PATIENT_RECORDS_SQL = f"WITH {_RECORDS_CTE} SELECT * FROM records"


def scored_patient_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display records with the model's risk, joined by (batch_id, hadm_id), never by position."""
    scores = score_admissions(spark, source_dir)
    return _records(spark, source_dir).join(scores, ["batch_id", "hadm_id"], "left").select(
        "batch_id", "hadm_id", "subject_id", "age", "avg_drg_severity", "avg_drg_mortality", "readmission_risk"
    )


def cohort_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place every batch stay in its age band's severity, mortality and age histograms.

    The histograms are tiny (three bands, at most a few dozen bins each), so
    they are broadcast to the records.
    """
    cohort = modelling.stored_cohort(spark, source_dir)
    comorb = F.broadcast(_cohorts.comorbidity_histogram(cohort))
    ages = _cohorts.age_histogram(cohort)
    ranges = F.broadcast(_cohorts.age_bin_ranges(cohort))
    records = _records(spark, source_dir).select("batch_id", "hadm_id", "age")
    stay_ids = records.select("hadm_id").distinct()
    means = comorbidity_means(read_table(spark, source_dir, "drg_codes").join(stay_ids, "hadm_id", "left_semi"))
    rec = records.join(means, "hadm_id", "left").fillna(0.0, subset=["avg_severity", "avg_mortality"])
    rec = rec.withColumn("age_band", _cohorts.age_band(F.col("age")))
    rec = rec.withColumn("severity_bin", F.when(F.col("age_band").isNotNull(), _cohorts.comorbidity_bin(F.col("avg_severity"))))
    rec = rec.withColumn("mortality_bin", F.when(F.col("age_band").isNotNull(), _cohorts.comorbidity_bin(F.col("avg_mortality"))))
    rec = rec.join(ranges, "age_band", "left").withColumn(
        "age_bin", _cohorts.age_bin_of(F.col("age"), F.col("lo"), F.col("hi"), F.col("nbins"))
    )
    sev = comorb.filter(F.col("metric") == "severity").select(
        "age_band", F.col("bin").alias("severity_bin"), F.col("rows").alias("severity_bin_rows"))
    mort = comorb.filter(F.col("metric") == "mortality").select(
        "age_band", F.col("bin").alias("mortality_bin"), F.col("rows").alias("mortality_bin_rows"))
    age_rows = F.broadcast(ages.select("age_band", F.col("bin").alias("age_bin"), F.col("rows").alias("age_bin_rows")))
    out = (
        rec.join(sev, ["age_band", "severity_bin"], "left")
        .join(mort, ["age_band", "mortality_bin"], "left")
        .join(age_rows, ["age_band", "age_bin"], "left")
    )
    return out.select(
        "batch_id", "hadm_id", "age_band", F.col("severity_bin").cast("int"), "severity_bin_rows",
        F.col("mortality_bin").cast("int"), "mortality_bin_rows", F.col("age_bin").cast("int"), "age_bin_rows",
    )


COHORT_COMPARISON_SQL = f"""
WITH {modelling.COHORT_HISTOGRAMS_CTE}, {_RECORDS_CTE},
m AS (SELECT hadm_id, COALESCE(avg(drg_severity), 0.0) AS sev, COALESCE(avg(drg_mortality), 0.0) AS mort
      FROM drg_codes GROUP BY hadm_id),
x AS (
  SELECT r.batch_id, r.hadm_id, r.age,
         CASE WHEN r.age >= 1 AND r.age < 25 THEN '1-24' WHEN r.age >= 25 AND r.age < 50 THEN '25-49'
              WHEN r.age >= 50 THEN '50+' END AS age_band,
         COALESCE(m.sev, 0.0) AS sev, COALESCE(m.mort, 0.0) AS mort
  FROM records r LEFT JOIN m ON m.hadm_id = r.hadm_id
),
y AS (
  SELECT x.*,
    CASE WHEN x.age_band IS NULL THEN NULL WHEN sev >= 0 AND sev < 4 THEN CAST(floor(sev) AS INTEGER) WHEN sev = 4 THEN 3 END AS severity_bin,
    CASE WHEN x.age_band IS NULL THEN NULL WHEN mort >= 0 AND mort < 4 THEN CAST(floor(mort) AS INTEGER) WHEN mort = 4 THEN 3 END AS mortality_bin,
    CASE WHEN x.age >= r.lo AND (x.age::DECIMAL(9, 1) < r.lo::DECIMAL(9, 1) + 5 * r.nb OR x.age = r.hi)
         THEN least(CAST(floor((x.age::DECIMAL(9, 1) - r.lo::DECIMAL(9, 1)) / 5) AS INTEGER), r.nb - 1) END AS age_bin
  FROM x LEFT JOIN r ON r.age_band = x.age_band
)
SELECT y.batch_id, y.hadm_id, y.age_band, y.severity_bin, s.rows AS severity_bin_rows,
       y.mortality_bin, mo.rows AS mortality_bin_rows, y.age_bin, ah.rows AS age_bin_rows
FROM y
LEFT JOIN ch s ON s.age_band = y.age_band AND s.metric = 'severity' AND s.bin = y.severity_bin
LEFT JOIN ch mo ON mo.age_band = y.age_band AND mo.metric = 'mortality' AND mo.bin = y.mortality_bin
LEFT JOIN ah ON ah.age_band = y.age_band AND ah.bin = y.age_bin
"""


def patient_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One JSON envelope per batch: ``{"count": n, "documents": [{"hadm_id", "patientInfo"}]}``.

    An envelope holds one batch, so the collected list is bounded by the
    batch's size; batches are spread over tasks by ``batch_id``.
    """
    rec = _records(spark, source_dir)
    info_cols = [c for c in RECORD_COLUMNS if c not in ("batch_id", "hadm_id")]
    info = F.struct(*[
        format_record_time(F.col(c)).alias(c) if c in ("admittime", "dischtime", "dob") else F.col(c)
        for c in info_cols
    ])
    entry = F.struct(F.col("hadm_id"), info.alias("patientInfo"))
    grouped = rec.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("record_count"), F.sort_array(F.collect_list(entry)).alias("documents")
    )
    body = F.to_json(F.struct(F.col("record_count").alias("count"), "documents"), {"ignoreNullFields": "false"})
    return grouped.select("batch_id", F.col("record_count").cast("long"), body.alias("body"))


def sample_discharge_batch(spark: SparkSession, source_dir: str, n: int = SAMPLE_DRAWS,
                           seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable batch of ``n`` stay ids drawn uniformly with replacement from the known stays."""
    return sample_with_replacement(spark, read_table(spark, source_dir, "admissions"), n, seed)


def refresh_worklist_from_batch(spark: SparkSession, source_dir: str, batch_id: int | None = None) -> DataFrame:
    """Score one batch (default: the newest request) and replace the worklist snapshot with its records."""
    batches = read_table(spark, source_dir, "discharge_batches")
    if batch_id is None:
        key = batches.agg(F.max(F.struct("requested_at", "batch_id")).alias("k")).first()["k"]
        if key is None:
            return spark.createDataFrame([], "hadm_id long, subject_id long, admittime timestamp_ntz, "
                                             "dischtime timestamp_ntz, dob timestamp_ntz, age double, "
                                             "readmission_risk double")
        batch_id = key["batch_id"]
    one = batches.filter(F.col("batch_id") == F.lit(batch_id))
    records = records_for(
        _pairs(one), read_table(spark, source_dir, "admissions"),
        read_table(spark, source_dir, "patients"), read_table(spark, source_dir, "drg_codes"),
    )
    scores = score_batches(spark, source_dir, one)
    scored = records.join(scores, ["batch_id", "hadm_id"], "left").drop("batch_id")
    snapshot, _ = publish_snapshot(scored, worklist_store(spark, source_dir))
    return snapshot.select("hadm_id", "subject_id", "admittime", "dischtime", "dob", "age", "readmission_risk")


PUBLISHED_COLUMNS = [
    "hadm_id", "subject_id", "admission_type", "diagnosis", "insurance", "ethnicity", "language", "marital_status",
    "gender", "admittime", "dischtime", "dob", "avg_drg_severity", "avg_drg_mortality", "age", "readmission_risk",
]


def published_worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    """The worklist as the dashboard gets it after a refresh from documents and then one from the newest batch.

    Reads the stored snapshot as it stands and adds the two-place score texts and the snapshot's size.
    """
    refresh_worklist(spark, source_dir)
    refresh_worklist_from_batch(spark, source_dir)
    snapshot, rows = read_snapshot(spark, source_dir)
    return snapshot.select(
        *PUBLISHED_COLUMNS,
        score_text(F.col("avg_drg_severity")).alias("severity_text"),
        score_text(F.col("avg_drg_mortality")).alias("mortality_text"),
        F.lit(rows).cast("long").alias("snapshot_rows"),
    )
