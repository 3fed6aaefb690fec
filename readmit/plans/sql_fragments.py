"""Shared pieces of the check SQL that the test suite runs in DuckDB.

Each job module states, next to its Spark code, a SQL text that computes
the same result by brute force over the raw tables (registered as views
named after the tables).  The tests run both and compare.  These fragments
hold the parts several of those texts share: stay pairing, category rules
and ages.  They are plain SQL, not used by the Spark jobs.
"""

# Every stay with its next stay (same patient, ordered by admittime then
# hadm_id), the patient's stay count, and the gap in days (0 without a next stay).
GAPPED_STAYS_CTE = """
paired AS (
  SELECT a.*,
         lead(hadm_id) OVER w AS next_hadm_id,
         lead(admittime) OVER w AS next_admittime,
         count(*) OVER (PARTITION BY subject_id) AS n_adm
  FROM admissions a
  WINDOW w AS (PARTITION BY subject_id ORDER BY admittime, hadm_id)
),
gapped AS (
  SELECT *,
         CAST(COALESCE(date_diff('day', CAST(dischtime AS DATE), CAST(next_admittime AS DATE)), 0) AS INTEGER)
           AS days_to_readmission
  FROM paired
)"""

ELIGIBLE = "has_chartevents_data = 1 AND hospital_expire_flag = 0"
LIVING = "subject_id IN (SELECT subject_id FROM patients WHERE expire_flag = 0)"
ADULT = "admission_type IS NOT NULL AND admission_type <> 'NEWBORN'"

ETHN_SQL = """CASE
  WHEN starts_with(ethnicity, 'WHITE') OR starts_with(ethnicity, 'EUROPEAN') OR starts_with(ethnicity, 'PORTUGUESE') THEN 'white/european'
  WHEN starts_with(ethnicity, 'BLACK') OR starts_with(ethnicity, 'AFRICAN') THEN 'black/african'
  WHEN starts_with(ethnicity, 'HISPANIC') OR starts_with(ethnicity, 'LATINO') THEN 'hispanic/latino'
  WHEN contains(ethnicity, 'MIDDLE EASTERN') THEN 'mideastern'
  WHEN starts_with(ethnicity, 'ASIAN') OR contains(ethnicity, 'ASIAN - INDIAN') THEN 'asian/indian'
  ELSE 'other' END"""

LANG_SQL = """CASE
  WHEN admission_type = 'NEWBORN' THEN 'newborn'
  WHEN language = 'ENGL' THEN 'english'
  WHEN language = '' THEN 'unknown'
  ELSE 'other' END"""

STATUS_SQL = """CASE
  WHEN COALESCE(marital_status, 'UNKNOWN') = 'NEWBORN' THEN 'MARITAL-NEWBORN'
  WHEN COALESCE(marital_status, 'UNKNOWN') IN ('', 'LIFE PARTNER') THEN 'MARITAL-OTHER'
  WHEN starts_with(COALESCE(marital_status, 'UNKNOWN'), 'UNKNOWN') THEN 'MARITAL-UNKNOWN'
  ELSE COALESCE(marital_status, 'UNKNOWN') END"""


def capped(expr: str) -> str:
    return f"(CASE WHEN ({expr}) > 200 THEN 91.0 ELSE ({expr}) END)"


def age_training_sql(dob: str, admit: str) -> str:
    days = f"CAST(date_diff('day', CAST({dob} AS DATE), CAST({admit} AS DATE)) AS DOUBLE)"
    return capped(f"round({days} / 365.0, 1)")


def age_serving_sql(dob: str, admit: str) -> str:
    days = f"CAST(date_diff('day', CAST({dob} AS DATE), CAST({admit} AS DATE)) AS DOUBLE)"
    return capped(f"round({days} / 364.25, 0)")


def age_record_sql(dob: str, admit: str) -> str:
    secs = f"CAST(epoch({admit}) - epoch({dob}) AS DOUBLE)"
    return capped(f"round_even({secs} / 31536000.0, 0)")


# The modelling table: eligible adult stays of living patients with features and label.
TRAINING_TABLE_CTE = GAPPED_STAYS_CTE + f""",
living AS (
  SELECT subject_id, arg_min(gender, row_id) AS gender, arg_min(dob, row_id) AS dob
  FROM patients WHERE expire_flag = 0 AND subject_id IS NOT NULL GROUP BY subject_id
),
means AS (
  SELECT hadm_id,
         COALESCE(avg(drg_severity), 0.0) AS avg_severity,
         COALESCE(avg(drg_mortality), 0.0) AS avg_mortality
  FROM drg_codes GROUP BY hadm_id
),
training AS (
  SELECT g.hadm_id, g.subject_id, g.admission_type, g.insurance, l.gender,
         {ETHN_SQL} AS ethn,
         {LANG_SQL} AS lang,
         {STATUS_SQL} AS status,
         CAST({age_training_sql('l.dob', 'g.admittime')} AS DOUBLE) AS age,
         CAST(COALESCE(m.avg_severity, 0.0) AS DOUBLE) AS avg_severity,
         CAST(COALESCE(m.avg_mortality, 0.0) AS DOUBLE) AS avg_mortality,
         g.days_to_readmission,
         CASE WHEN g.days_to_readmission BETWEEN 1 AND 30 THEN 1.0 ELSE 0.0 END::DOUBLE AS label
  FROM gapped g
  JOIN living l ON g.subject_id = l.subject_id
  LEFT JOIN means m ON g.hadm_id = m.hadm_id
  WHERE g.has_chartevents_data = 1 AND g.hospital_expire_flag = 0
    AND g.admission_type IS NOT NULL AND g.admission_type <> 'NEWBORN'
)"""
