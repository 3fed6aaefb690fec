"""Stay-level jobs over the raw tables: pairing, gaps, labels, rates, DRG means.

Each job takes ``(spark, source_dir)``, reads the tables it needs from the
folder and returns a lazy DataFrame.  The ``*_SQL`` constants beside them
state the same result as brute-force SQL over the raw tables; the tests
run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readmit.operators import episodes, rates
from readmit.operators.comorbidity import comorbidity_means as _means
from readmit.operators.comorbidity import comorbidity_means_zero_filled as _means_zero
from readmit.operators.history import stay_history
from readmit.operators.patients import age_formulas as _age_formulas
from readmit.operators.patients import keep_living, living_patients
from readmit.operators.patients import patients_for_batches as _patients_for_batches
from readmit.operators.patients import stay_demographics as _stay_demographics
from readmit.functions.categories import ethnicity_group, language_group, marital_group
from readmit.functions.ages import days_between
from readmit.plans.sql_fragments import (
    ADULT, ELIGIBLE, ETHN_SQL, GAPPED_STAYS_CTE, LANG_SQL, LIVING, STATUS_SQL,
    age_record_sql, age_serving_sql, age_training_sql,
)
from readmit.plans.training_table import is_adult
from readmit.session import materialize
from readmit.sources.tables import read_table


def _tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, source_dir, n) for n in names]


# --- readmission rates by admission type (the flagship query) -------------

def readmission_rates_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """30- and 90-day readmission counts and rates per admission type.

    Stays: eligible stays (chart data, no death in hospital) of patients with
    a living patient row, newborns included.  The next stay is found over
    all stays, so an ineligible return still counts.
    """
    admissions, patients = _tables(spark, source_dir, "admissions", "patients")
    stays = keep_living(episodes.eligible(episodes.with_gap(admissions)), patients)
    return rates.readmission_rates(stays, ["admission_type"], (30, 90))


READMISSION_RATES_BY_TYPE_SQL = f"""
WITH {GAPPED_STAYS_CTE}
SELECT admission_type,
       CAST(count(*) AS BIGINT) AS stays,
       CAST(sum(CASE WHEN days_to_readmission BETWEEN 1 AND 30 THEN 1 ELSE 0 END) AS BIGINT) AS readmit_30,
       CAST(sum(CASE WHEN days_to_readmission BETWEEN 1 AND 90 THEN 1 ELSE 0 END) AS BIGINT) AS readmit_90,
       CAST(sum(CASE WHEN days_to_readmission BETWEEN 1 AND 30 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS rate_30,
       CAST(sum(CASE WHEN days_to_readmission BETWEEN 1 AND 90 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS rate_90
FROM gapped
WHERE {ELIGIBLE} AND {LIVING}
GROUP BY admission_type
"""


def readmission_rates_row_adjacency(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same rates with the historical pairing: the next stay has ``row_id + 1``."""
    admissions, patients = _tables(spark, source_dir, "admissions", "patients")
    stays = keep_living(episodes.eligible(episodes.with_gap(admissions, adjacency="row_id")), patients)
    return rates.readmission_rates(stays, ["admission_type"], (30, 90))


READMISSION_RATES_ROW_ADJACENCY_SQL = f"""
WITH adj AS (
  SELECT b.*, a.admittime AS next_admittime
  FROM admissions b LEFT JOIN admissions a
    ON a.subject_id = b.subject_id AND a.row_id = b.row_id + 1
), gapped AS (
  SELECT *, CAST(COALESCE(date_diff('day', CAST(dischtime AS DATE), CAST(next_admittime AS DATE)), 0) AS INTEGER) AS gap
  FROM adj
)
SELECT admission_type,
       CAST(count(*) AS BIGINT) AS stays,
       CAST(sum(CASE WHEN gap BETWEEN 1 AND 30 THEN 1 ELSE 0 END) AS BIGINT) AS readmit_30,
       CAST(sum(CASE WHEN gap BETWEEN 1 AND 90 THEN 1 ELSE 0 END) AS BIGINT) AS readmit_90,
       CAST(sum(CASE WHEN gap BETWEEN 1 AND 30 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS rate_30,
       CAST(sum(CASE WHEN gap BETWEEN 1 AND 90 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS rate_90
FROM gapped
WHERE {ELIGIBLE} AND {LIVING}
GROUP BY admission_type
"""


# --- patients and their stays ----------------------------------------------

def admissions_per_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of stays of every patient id in the admissions table."""
    (admissions,) = _tables(spark, source_dir, "admissions")
    return episodes.admissions_per_patient(admissions)


ADMISSIONS_PER_PATIENT_SQL = """
SELECT subject_id, CAST(count(*) AS BIGINT) AS num_admissions FROM admissions GROUP BY subject_id
"""


def repeat_patient_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays of patients with two or more stays, with the patient's stay count."""
    (admissions,) = _tables(spark, source_dir, "admissions")
    return episodes.repeat_patient_admissions(admissions)


REPEAT_PATIENT_ADMISSIONS_SQL = """
WITH c AS (SELECT subject_id, count(*) AS n FROM admissions GROUP BY subject_id HAVING count(*) > 1)
SELECT a.row_id, a.subject_id, a.hadm_id, a.admittime, a.dischtime, CAST(c.n AS BIGINT) AS num_admissions
FROM admissions a JOIN c ON a.subject_id = c.subject_id
"""


def next_admission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stay that has a following stay, with the next stay and the gap in days."""
    (admissions,) = _tables(spark, source_dir, "admissions")
    return episodes.next_admission(admissions)


NEXT_ADMISSION_SQL = f"""
WITH {GAPPED_STAYS_CTE}
SELECT subject_id, hadm_id AS disch_hadm_id, next_hadm_id AS admit_hadm_id,
       dischtime AS dischargetime, next_admittime AS readmittime,
       days_to_readmission AS days_until_readmission
FROM gapped WHERE next_hadm_id IS NOT NULL
"""


def stay_history_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length of every stay and the patient's hospital use in the year before it."""
    (admissions,) = _tables(spark, source_dir, "admissions")
    return stay_history(admissions)


STAY_HISTORY_FEATURES_SQL = """
WITH s AS (SELECT *, CAST(admittime AS DATE) AS a, CAST(dischtime AS DATE) AS d,
                  lag(CAST(dischtime AS DATE)) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS previous FROM admissions),
e AS (SELECT s.row_id, count(*) AS stays, count(*) FILTER (WHERE p.admission_type = 'EMERGENCY') AS emergencies
      FROM s JOIN s p ON p.subject_id = s.subject_id AND (p.admittime, p.hadm_id) < (s.admittime, s.hadm_id) AND s.a - p.d BETWEEN 0 AND 365
      GROUP BY s.row_id)
SELECT hadm_id, subject_id, CAST(d - a AS INTEGER) AS length_of_stay, coalesce(e.stays, 0) AS prior_stays_365,
       coalesce(e.emergencies, 0) AS prior_emergencies_365, CASE WHEN a - previous BETWEEN 1 AND 30 THEN 1 ELSE 0 END AS is_return
FROM s LEFT JOIN e USING (row_id)
"""


def readmission_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every eligible stay with its gap to the next stay (0 for a last stay)."""
    (admissions,) = _tables(spark, source_dir, "admissions")
    return episodes.readmission_gaps(admissions)


READMISSION_GAPS_SQL = f"""
WITH {GAPPED_STAYS_CTE}
SELECT hadm_id, subject_id, admittime, admission_type, ethnicity,
       COALESCE(marital_status, 'UNKNOWN') AS marital_status, insurance, language, next_hadm_id,
       CAST(CASE WHEN next_hadm_id IS NOT NULL THEN n_adm END AS BIGINT) AS num_admissions,
       days_to_readmission
FROM gapped WHERE {ELIGIBLE}
"""


def readmission_label(spark: SparkSession, source_dir: str, horizon: int = 30) -> DataFrame:
    """Label 1.0 for eligible stays readmitted 1 to ``horizon`` days after discharge."""
    (admissions,) = _tables(spark, source_dir, "admissions")
    return episodes.readmission_label(episodes.readmission_gaps(admissions), horizon)


READMISSION_LABEL_SQL = f"""
WITH {GAPPED_STAYS_CTE}
SELECT hadm_id, days_to_readmission,
       CAST(CASE WHEN days_to_readmission BETWEEN 1 AND 30 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label
FROM gapped WHERE {ELIGIBLE}
"""


def cohort_funnel_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts at each stage of the training cohort, from one aggregation pass."""
    admissions, patients = _tables(spark, source_dir, "admissions", "patients")
    living_ids = living_patients(patients).select("subject_id").distinct().withColumn("_living", F.lit(True))
    stays = episodes.with_gap(admissions).join(living_ids, "subject_id", "left")
    is_eligible = (F.col("has_chartevents_data") == 1) & (F.col("hospital_expire_flag") == 0)
    is_living = is_eligible & F.col("_living").isNotNull()
    adult = is_living & is_adult(F.col("admission_type"))
    positive = adult & episodes.readmitted_within(F.col("days_to_readmission"), 30)
    counts = stays.agg(
        F.count(F.lit(1)).alias("c1"), F.count_if(is_eligible).alias("c2"), F.count_if(is_living).alias("c3"),
        F.count_if(adult).alias("c4"), F.count_if(positive).alias("c5"),
    )
    stages = ["stays", "eligible", "living", "adults", "readmitted_30"]
    stack = ", ".join(f"{i + 1}, '{name}', c{i + 1}" for i, name in enumerate(stages))
    return counts.selectExpr(f"stack({len(stages)}, {stack}) AS (stage_order, stage, rows)").select(
        F.col("stage_order").cast("int"), "stage", F.col("rows").cast("long")
    )


COHORT_FUNNEL_COUNTS_SQL = f"""
WITH {GAPPED_STAYS_CTE},
f AS (
  SELECT *, ({ELIGIBLE}) AS e, ({LIVING}) AS l, ({ADULT}) AS ad,
         days_to_readmission BETWEEN 1 AND 30 AS pos
  FROM gapped
)
SELECT * FROM (
  SELECT 1 AS stage_order, 'stays' AS stage, CAST(count(*) AS BIGINT) AS rows FROM f
  UNION ALL SELECT 2, 'eligible', CAST(count(*) FILTER (WHERE e) AS BIGINT) FROM f
  UNION ALL SELECT 3, 'living', CAST(count(*) FILTER (WHERE e AND l) AS BIGINT) FROM f
  UNION ALL SELECT 4, 'adults', CAST(count(*) FILTER (WHERE e AND l AND ad) AS BIGINT) FROM f
  UNION ALL SELECT 5, 'readmitted_30', CAST(count(*) FILTER (WHERE e AND l AND ad AND pos) AS BIGINT) FROM f
)
"""


def monthly_admission_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays admitted and discharged in each calendar month; months without either give no row."""
    stays = read_table(spark, source_dir, "admissions")
    count = lambda time, admitted, discharged: stays.groupBy(F.to_date(F.date_trunc("month", time)).alias("month")).agg(
        F.count(F.lit(1)).alias("n")).select("month", (F.col("n") * admitted).alias("a"), (F.col("n") * discharged).alias("d"))
    return count("admittime", 1, 0).union(count("dischtime", 0, 1)).groupBy("month").agg(
        F.sum("a").alias("admitted"), F.sum("d").alias("discharged"))


def weekly_readmission_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly 30-day readmission rate of eligible stays of living patients, by discharge week."""
    admissions, patients = _tables(spark, source_dir, "admissions", "patients")
    stays = keep_living(episodes.eligible(episodes.with_gap(admissions)), patients)
    return rates.weekly_rate(stays, 30)


WEEKLY_READMISSION_RATE_SQL = f"""
WITH {GAPPED_STAYS_CTE},
s AS (
  SELECT CAST(CAST(dischtime AS DATE) + CAST((7 - isodow(CAST(dischtime AS DATE))) % 7 AS INTEGER) AS DATE) AS week_ending,
         days_to_readmission
  FROM gapped WHERE {ELIGIBLE} AND {LIVING}
)
SELECT week_ending, CAST(count(*) AS BIGINT) AS stays,
       CAST(count(*) FILTER (WHERE days_to_readmission BETWEEN 1 AND 30) AS BIGINT) AS readmitted,
       CAST(count(*) FILTER (WHERE days_to_readmission BETWEEN 1 AND 30) AS DOUBLE) / count(*) AS readmission_rate
FROM s GROUP BY week_ending
"""


def earliest_admissions(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` stays by admission time (ties by ``hadm_id``), numbered from 1.

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps only its
    own best ``n`` rows, so nothing close to the table reaches one task.
    """
    (admissions,) = _tables(spark, source_dir, "admissions")
    top = admissions.select("hadm_id", "subject_id", "admittime", "dischtime").orderBy("admittime", "hadm_id").limit(n)
    position = F.row_number().over(Window.orderBy("admittime", "hadm_id")).cast("int")
    return top.withColumn("position", position).select("position", "hadm_id", "subject_id", "admittime", "dischtime")


EARLIEST_ADMISSIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY admittime, hadm_id) AS INTEGER) AS position,
       hadm_id, subject_id, admittime, dischtime
FROM admissions ORDER BY admittime, hadm_id LIMIT 3
"""


# --- DRG means ---------------------------------------------------------------

def comorbidity_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean DRG severity and mortality per stay, skipping missing scores (0.0 when none)."""
    (drg,) = _tables(spark, source_dir, "drg_codes")
    return _means(drg)


COMORBIDITY_MEANS_SQL = """
SELECT hadm_id, CAST(COALESCE(avg(drg_severity), 0.0) AS DOUBLE) AS avg_severity,
       CAST(COALESCE(avg(drg_mortality), 0.0) AS DOUBLE) AS avg_mortality
FROM drg_codes GROUP BY hadm_id
"""


def comorbidity_means_zero_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean DRG severity and mortality per stay, counting a missing score as 0."""
    (drg,) = _tables(spark, source_dir, "drg_codes")
    return _means_zero(drg)


COMORBIDITY_MEANS_ZERO_FILLED_SQL = """
SELECT hadm_id, CAST(avg(COALESCE(drg_severity, 0)) AS DOUBLE) AS avg_drg_severity,
       CAST(avg(COALESCE(drg_mortality, 0)) AS DOUBLE) AS avg_drg_mortality
FROM drg_codes GROUP BY hadm_id
"""


# --- categories and ages ------------------------------------------------------

def category_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grouped ethnicity, language and marital status of every stay."""
    (admissions,) = _tables(spark, source_dir, "admissions")
    return admissions.select(
        "hadm_id",
        ethnicity_group(F.col("ethnicity")).alias("ethn"),
        language_group(F.col("admission_type"), F.col("language")).alias("lang"),
        marital_group(F.col("marital_status")).alias("status"),
    )


CATEGORY_GROUPS_SQL = f"""
SELECT hadm_id, {ETHN_SQL} AS ethn, {LANG_SQL} AS lang, {STATUS_SQL} AS status FROM admissions
"""


def stay_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stay with gender, birth date and training age; stays without a patient row are kept."""
    admissions, patients = _tables(spark, source_dir, "admissions", "patients")
    return _stay_demographics(admissions, patients)


_PATIENT_ONE_ROW = """(SELECT subject_id, arg_min(gender, row_id) AS gender, arg_min(dob, row_id) AS dob,
        arg_min(expire_flag, row_id) AS expire_flag
  FROM patients WHERE subject_id IS NOT NULL GROUP BY subject_id)"""

STAY_DEMOGRAPHICS_SQL = f"""
SELECT a.hadm_id, a.subject_id, p.gender, p.dob, CAST({age_training_sql('p.dob', 'a.admittime')} AS DOUBLE) AS age
FROM admissions a LEFT JOIN {_PATIENT_ONE_ROW} p ON a.subject_id = p.subject_id
"""


def age_formulas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age at admission by the training, serving and record formulas."""
    admissions, patients = _tables(spark, source_dir, "admissions", "patients")
    return _age_formulas(admissions, patients)


AGE_FORMULAS_SQL = f"""
SELECT a.hadm_id,
       CAST({age_training_sql('p.dob', 'a.admittime')} AS DOUBLE) AS age_training,
       CAST({age_serving_sql('p.dob', 'a.admittime')} AS DOUBLE) AS age_serving,
       CAST({age_record_sql('p.dob', 'a.admittime')} AS DOUBLE) AS age_record
FROM admissions a JOIN {_PATIENT_ONE_ROW} p ON a.subject_id = p.subject_id
"""


def patients_for_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient rows behind the known stays of each discharge batch."""
    batches, admissions, patients = _tables(spark, source_dir, "discharge_batches", "admissions", "patients")
    return _patients_for_batches(batches, admissions, patients)


PATIENTS_FOR_BATCHES_SQL = f"""
SELECT DISTINCT b.batch_id, a.subject_id, p.gender, p.dob, p.expire_flag
FROM discharge_batches b
JOIN admissions a ON a.hadm_id = b.hadm_id
JOIN {_PATIENT_ONE_ROW} p ON p.subject_id = a.subject_id
"""


def readmission_rates_by_insurance(spark: SparkSession, source_dir: str) -> DataFrame:
    """30- and 90-day readmission counts and rates per insurance value (raw text, null its own group).

    Same stays and pairing as :func:`readmission_rates_by_type`; insurance is
    the other grouping the discharge dashboard filters by.
    """
    admissions, patients = _tables(spark, source_dir, "admissions", "patients")
    stays = keep_living(episodes.eligible(episodes.with_gap(admissions)), patients)
    return rates.readmission_rates(stays, ["insurance"], (30, 90))


READMISSION_RATES_BY_INSURANCE_SQL = READMISSION_RATES_BY_TYPE_SQL.replace("admission_type", "insurance")


def readmission_rates_by_ethnicity_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """30- and 90-day readmission counts and rates per grouped ethnicity (the model's six groups)."""
    admissions, patients = _tables(spark, source_dir, "admissions", "patients")
    stays = keep_living(episodes.eligible(episodes.with_gap(admissions)), patients)
    grouped = stays.withColumn("ethn", ethnicity_group(F.col("ethnicity")))
    return rates.readmission_rates(grouped, ["ethn"], (30, 90))


def post_discharge_outcomes(spark: SparkSession, source_dir: str, horizon: int = 30) -> DataFrame:
    """What follows a discharge within ``horizon`` days per admission type: readmission, death or neither.

    Covers eligible stays of all known patients.  ``survivor_stays`` and
    ``survivor_rate`` leave out patients who are known to have died at any
    time, as the modelling table does, and so show how that shifts the rate.
    """
    admissions, patients = _tables(spark, source_dir, "admissions", "patients")
    people = materialize(
        patients.groupBy("subject_id").agg(F.min_by("dod", "row_id").alias("dod"), F.min("expire_flag").alias("expire_flag")), "patient-deaths")
    stays = episodes.eligible(episodes.with_gap(admissions)).join(people, "subject_id")
    readmitted = episodes.readmitted_within(F.col("days_to_readmission"), horizon)
    died = ~readmitted & F.coalesce(days_between(F.col("dischtime"), F.col("dod")).between(0, horizon), F.lit(False))
    survivor = F.col("expire_flag") == 0
    return stays.groupBy("admission_type").agg(
        F.count("*").alias("stays"),
        F.count_if(readmitted).alias("readmitted_30"),
        F.count_if(died).alias("died_30"),
        F.count_if(~readmitted & ~died).alias("neither_30"),
        F.avg(readmitted.cast("double")).alias("readmission_rate"),
        F.count_if(survivor).alias("survivor_stays"),
        F.avg(F.when(survivor, readmitted.cast("double"))).alias("survivor_rate"),
    )


POST_DISCHARGE_OUTCOMES_SQL = f"""
WITH {GAPPED_STAYS_CTE}, people AS (
  SELECT subject_id, (SELECT dod FROM patients q WHERE q.subject_id = p.subject_id ORDER BY row_id LIMIT 1) AS dod, min(expire_flag) AS expire_flag
  FROM patients p GROUP BY subject_id
), outcomes AS (
  SELECT admission_type, expire_flag,
         CASE WHEN days_to_readmission BETWEEN 1 AND 30 THEN 'readmitted'
              WHEN CAST(dod AS DATE) - CAST(dischtime AS DATE) BETWEEN 0 AND 30 THEN 'died' ELSE 'neither' END AS outcome
  FROM gapped JOIN people USING (subject_id) WHERE {ELIGIBLE}
)
SELECT admission_type, count(*) AS stays,
       count(*) FILTER (outcome = 'readmitted') AS readmitted_30,
       count(*) FILTER (outcome = 'died') AS died_30,
       count(*) FILTER (outcome = 'neither') AS neither_30,
       count(*) FILTER (outcome = 'readmitted') / count(*) AS readmission_rate,
       count(*) FILTER (expire_flag = 0) AS survivor_stays,
       count(*) FILTER (expire_flag = 0 AND outcome = 'readmitted') / nullif(count(*) FILTER (expire_flag = 0), 0) AS survivor_rate
FROM outcomes GROUP BY admission_type
"""


READMISSION_RATES_BY_ETHNICITY_GROUP_SQL = f"""
WITH {GAPPED_STAYS_CTE}
SELECT {ETHN_SQL} AS ethn,
       CAST(count(*) AS BIGINT) AS stays,
       CAST(sum(CASE WHEN days_to_readmission BETWEEN 1 AND 30 THEN 1 ELSE 0 END) AS BIGINT) AS readmit_30,
       CAST(sum(CASE WHEN days_to_readmission BETWEEN 1 AND 90 THEN 1 ELSE 0 END) AS BIGINT) AS readmit_90,
       CAST(sum(CASE WHEN days_to_readmission BETWEEN 1 AND 30 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS rate_30,
       CAST(sum(CASE WHEN days_to_readmission BETWEEN 1 AND 90 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS rate_90
FROM gapped
WHERE {ELIGIBLE} AND {LIVING}
GROUP BY 1
"""
