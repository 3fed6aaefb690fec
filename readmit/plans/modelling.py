"""Jobs over the labelled modelling table: the table itself, its profiles,
encodings, cohorts, histograms, samples and a text round trip.

Each job takes ``(spark, source_dir)`` and returns a lazy DataFrame (a few
compute a bound or a count first).  ``*_SQL`` constants state the same
result as brute-force SQL over the raw tables for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmit.functions.categories import serving_codes
from readmit.functions.keyed_random import keyed_uniform_sql
from readmit.model.features import encode_categories as _encode
from readmit.model.features import feature_vectors as _feature_vectors
from readmit.operators import cohorts as _cohorts
from readmit.operators import profile as _profile
from readmit.operators.patients import attach_demographics
from readmit.operators.rates import label_rates, readmission_rate_overall as _rate_overall
from readmit.operators.sampling import bernoulli_sample as _bernoulli
from readmit.plans.sql_fragments import TRAINING_TABLE_CTE
from readmit.plans.training_table import build_training_table as _build
from readmit.session import dataset_tag, materialize, work_path
from readmit.sources import text as _text
from readmit.sources import versioned
from readmit.sources.tables import TRAINING_TABLE, read_table

BERNOULLI_SEED = 7
BERNOULLI_FRACTION = 0.2


def training_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(
        read_table(spark, source_dir, "admissions"),
        read_table(spark, source_dir, "patients"),
        read_table(spark, source_dir, "drg_codes"),
    )


def build_training_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per eligible adult stay of a living patient, with features and the 30-day label."""
    return training_table(spark, source_dir)


BUILD_TRAINING_TABLE_SQL = f"WITH {TRAINING_TABLE_CTE} SELECT * FROM training"


def readmission_rate_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 30-day rate over the modelling table, which is also the class balance."""
    return _rate_overall(training_table(spark, source_dir))


READMISSION_RATE_OVERALL_SQL = f"""
WITH {TRAINING_TABLE_CTE}
SELECT CAST(count(*) AS BIGINT) AS stays, CAST(count(*) FILTER (WHERE label = 1.0) AS BIGINT) AS readmitted,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE label = 1.0) AS DOUBLE) / count(*) END AS readmission_rate
FROM training
"""

COHORT_BAND_SQL = """CASE WHEN age >= 1 AND age < 25 THEN '1-24' WHEN age >= 25 AND age < 50 THEN '25-49'
  WHEN age >= 50 THEN '50+' END"""
_COHORT_CTE = f"""{TRAINING_TABLE_CTE},
cohort AS (
  SELECT hadm_id, {COHORT_BAND_SQL} AS age_band, age, avg_severity, avg_mortality FROM training
  WHERE ({COHORT_BAND_SQL}) IS NOT NULL
)"""


def readmission_rates_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """30-day readmission rate of the modelling table per dashboard age band."""
    table = training_table(spark, source_dir).withColumn("age_band", _cohorts.age_band(F.col("age")))
    return label_rates(table.filter(F.col("age_band").isNotNull()), ["age_band"]).select(
        "age_band", "stays", "readmitted", "readmission_rate"
    )


READMISSION_RATES_BY_AGE_BAND_SQL = f"""
WITH {TRAINING_TABLE_CTE}
SELECT {COHORT_BAND_SQL} AS age_band, CAST(count(*) AS BIGINT) AS stays,
       CAST(count(*) FILTER (WHERE label = 1.0) AS BIGINT) AS readmitted,
       CAST(count(*) FILTER (WHERE label = 1.0) AS DOUBLE) / count(*) AS readmission_rate
FROM training WHERE ({COHORT_BAND_SQL}) IS NOT NULL GROUP BY 1
"""


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the modelling table that hold nulls, with their null counts."""
    return _profile.null_profile(training_table(spark, source_dir))


NULL_PROFILE_SQL = f"""
WITH {TRAINING_TABLE_CTE},
c AS (SELECT {", ".join(f"count(*) FILTER (WHERE {f.name} IS NULL) AS {f.name}" for f in TRAINING_TABLE.fields)} FROM training)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count
FROM (UNPIVOT c ON COLUMNS(*) INTO NAME column_name VALUE null_count) WHERE null_count > 0
"""


def label_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """The labels of the modelling table indexed by falling frequency."""
    return _profile.label_index(training_table(spark, source_dir))


LABEL_INDEX_SQL = f"""
WITH {TRAINING_TABLE_CTE},
c AS (SELECT CAST(label AS VARCHAR) AS label, CAST(count(*) AS BIGINT) AS rows FROM training GROUP BY 1)
SELECT label, rows, CAST(row_number() OVER (ORDER BY rows DESC, label) - 1 AS DOUBLE) AS label_index FROM c
"""

_CODES_SQL = """
  CASE admission_type WHEN 'EMERGENCY' THEN 0.0 WHEN 'URGENT' THEN 1.0 ELSE 2.0 END AS admission_type,
  CASE insurance WHEN 'Private' THEN 0.0 WHEN 'Medicare' THEN 1.0 WHEN 'Medicaid' THEN 2.0 WHEN 'Government' THEN 3.0
    WHEN 'Self Pay' THEN 4.0 ELSE 5.0 END AS insurance,
  CASE gender WHEN 'M' THEN 0.0 WHEN 'F' THEN 1.0 ELSE 2.0 END AS gender,
  CASE ethn WHEN 'white/european' THEN 0.0 WHEN 'black/african' THEN 1.0 WHEN 'hispanic/latino' THEN 2.0
    WHEN 'mideastern' THEN 3.0 WHEN 'asian/indian' THEN 4.0 ELSE 5.0 END AS ethn,
  CASE lang WHEN 'english' THEN 0.0 WHEN 'other' THEN 1.0 ELSE 2.0 END AS lang,
  CASE status WHEN 'MARRIED' THEN 0.0 WHEN 'DIVORCED' THEN 1.0 WHEN 'SINGLE' THEN 2.0 WHEN 'WIDOWED' THEN 3.0
    WHEN 'SEPARATED' THEN 4.0 ELSE 5.0 END AS status"""


def encode_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The modelling table with the six categorical features as training codes."""
    return _encode(training_table(spark, source_dir)).select(
        "hadm_id", "admission_type", "insurance", "gender", "ethn", "lang", "status",
        "age", "avg_severity", "avg_mortality", "label", "days_to_readmission",
    )


ENCODE_CATEGORIES_SQL = f"""
WITH {TRAINING_TABLE_CTE}
SELECT hadm_id, {_CODES_SQL}, age, avg_severity, avg_mortality, label, days_to_readmission FROM training
"""


def encode_serving_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stay encoded with the scoring service's own codebook from raw values."""
    stays = attach_demographics(read_table(spark, source_dir, "admissions"), read_table(spark, source_dir, "patients"))
    codes = serving_codes()
    return stays.select("hadm_id", *[codes[c].alias(c) for c in codes])


ENCODE_SERVING_CATEGORIES_SQL = """
WITH p AS (SELECT subject_id, arg_min(gender, row_id) AS gender FROM patients WHERE subject_id IS NOT NULL GROUP BY 1)
SELECT a.hadm_id,
  CASE a.admission_type WHEN 'NEWBORN' THEN 0.0 WHEN 'EMERGENCY' THEN 1.0 WHEN 'URGENT' THEN 2.0 ELSE 3.0 END AS admission_type,
  CASE a.insurance WHEN 'Private' THEN 0.0 WHEN 'Medicare' THEN 1.0 WHEN 'Medicaid' THEN 2.0 WHEN 'Government' THEN 3.0
    WHEN 'Self Pay' THEN 4.0 ELSE 5.0 END AS insurance,
  CASE p.gender WHEN 'M' THEN 0.0 WHEN 'F' THEN 1.0 ELSE 2.0 END AS gender,
  CASE WHEN starts_with(a.ethnicity, 'WHITE') OR starts_with(a.ethnicity, 'EUROPEAN') OR starts_with(a.ethnicity, 'PORTUGUESE') THEN 0.0
       WHEN starts_with(a.ethnicity, 'BLACK') OR starts_with(a.ethnicity, 'AFRICAN') THEN 1.0
       WHEN starts_with(a.ethnicity, 'HISPANIC') OR starts_with(a.ethnicity, 'LATINO') THEN 2.0
       WHEN contains(a.ethnicity, 'MIDDLE EASTERN') THEN 3.0
       WHEN starts_with(a.ethnicity, 'ASIAN') OR contains(a.ethnicity, 'ASIAN - INDIAN') THEN 4.0 ELSE 5.0 END AS ethn,
  CASE WHEN a.admission_type = 'NEWBORN' THEN 0.0 WHEN a.language = 'ENGL' THEN 1.0 WHEN a.language = '' THEN 2.0
       ELSE 3.0 END AS lang,
  CASE WHEN a.marital_status = 'NEWBORN' THEN 0.0 WHEN a.marital_status IN ('', 'LIFE PARTNER') THEN 1.0
       WHEN starts_with(a.marital_status, 'UNKNOWN') THEN 2.0 WHEN a.marital_status = 'MARRIED' THEN 3.0
       WHEN a.marital_status = 'DIVORCED' THEN 4.0 WHEN a.marital_status = 'SINGLE' THEN 5.0
       WHEN a.marital_status = 'WIDOWED' THEN 6.0 WHEN a.marital_status = 'SEPARATED' THEN 7.0 ELSE 8.0 END AS status
FROM admissions a LEFT JOIN p ON a.subject_id = p.subject_id
"""


def feature_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine-number feature vector and label of every modelling row."""
    return _feature_vectors(training_table(spark, source_dir))


FEATURE_VECTORS_SQL = f"""
WITH {TRAINING_TABLE_CTE}, e AS (SELECT hadm_id, {_CODES_SQL}, avg_severity, avg_mortality, age, label FROM training)
SELECT hadm_id, [admission_type, insurance, gender, ethn, lang, status, avg_severity, avg_mortality, age] AS features,
       label FROM e
"""


def category_arity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct codes of each encoded categorical feature beside its codebook size."""
    return _profile.category_arity(_encode(training_table(spark, source_dir)))


CATEGORY_ARITY_SQL = f"""
WITH {TRAINING_TABLE_CTE}, e AS (SELECT {_CODES_SQL} FROM training)
SELECT * FROM (
  SELECT 0 AS position, 'admission_type' AS feature, CAST(count(DISTINCT admission_type) AS BIGINT) AS distinct_codes, 3 AS codebook_arity FROM e
  UNION ALL SELECT 1, 'insurance', count(DISTINCT insurance), 6 FROM e
  UNION ALL SELECT 2, 'gender', count(DISTINCT gender), 3 FROM e
  UNION ALL SELECT 3, 'ethn', count(DISTINCT ethn), 6 FROM e
  UNION ALL SELECT 4, 'lang', count(DISTINCT lang), 3 FROM e
  UNION ALL SELECT 5, 'status', count(DISTINCT status), 6 FROM e
)
"""


def training_csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the modelling table as headed CSV in a new folder and read it back with its schema."""
    base = work_path(spark, "csv", dataset_tag(source_dir))
    path = f"{base}/{versioned.new_version()}"
    _text.csv_sink(training_table(spark, source_dir), path)
    return _text.csv_scan(spark, path, TRAINING_TABLE)


TRAINING_CSV_ROUND_TRIP_SQL = BUILD_TRAINING_TABLE_SQL


def bernoulli_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A repeatable 20% sample of the modelling table, decided per stay by a keyed draw."""
    return _bernoulli(training_table(spark, source_dir), BERNOULLI_FRACTION, BERNOULLI_SEED).select(
        "hadm_id", "age", "label"
    )


BERNOULLI_SAMPLE_SQL = f"""
WITH {TRAINING_TABLE_CTE}
SELECT hadm_id, age, label FROM training WHERE {keyed_uniform_sql(BERNOULLI_SEED, 'hadm_id')} < {BERNOULLI_FRACTION}
"""


def equal_width_age_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Thirty equal-width bins of age over the modelling table, empty bins included."""
    return _cohorts.equal_width_histogram(training_table(spark, source_dir), "age", 30)


EQUAL_WIDTH_AGE_HISTOGRAM_SQL = f"""
WITH {TRAINING_TABLE_CTE},
b AS (SELECT min(age) AS lo, max(age) AS hi, (max(age) - min(age)) / 30.0 AS w FROM training WHERE age IS NOT NULL),
v AS (SELECT CASE WHEN b.w = 0 THEN 0 ELSE least(CAST(floor((t.age - b.lo) / b.w) AS INTEGER), 29) END AS bin
      FROM training t, b WHERE t.age IS NOT NULL),
c AS (SELECT bin, count(*) AS n FROM v GROUP BY bin)
SELECT CAST(g.range AS INTEGER) AS bin, b.lo + g.range * b.w AS bin_start, b.lo + (g.range + 1) * b.w AS bin_end,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS rows
FROM range(0, 30) g CROSS JOIN b LEFT JOIN c ON c.bin = g.range
"""


def age_band_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reference population of each age band: age and mean scores of modelling rows."""
    return _cohorts.age_band_cohort(training_table(spark, source_dir))


AGE_BAND_COHORT_SQL = f"WITH {_COHORT_CTE} SELECT * FROM cohort"


def stored_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """The age-band cohort written once to the checkpoint folder.

    Histogram jobs read the cohort several times (counts, bin ranges, the
    grid of bands); writing it once computes the modelling table once
    instead of once per read.
    """
    return materialize(age_band_cohort(spark, source_dir), "cohort")


def comorbidity_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit-bin counts of mean severity and mortality per age band, empty bins included."""
    return _cohorts.comorbidity_histogram(stored_cohort(spark, source_dir))


_COMORBIDITY_HIST_PARTS = """
long AS (SELECT age_band, 'severity' AS metric, avg_severity AS v FROM cohort
         UNION ALL SELECT age_band, 'mortality', avg_mortality FROM cohort),
binned AS (SELECT age_band, metric, CASE WHEN v >= 0 AND v < 4 THEN CAST(floor(v) AS INTEGER) WHEN v = 4 THEN 3 END AS bin
           FROM long),
cc AS (SELECT age_band, metric, bin, count(*) AS n FROM binned WHERE bin IS NOT NULL GROUP BY ALL),
grid AS (SELECT DISTINCT c0.age_band, m.metric, CAST(b.range AS INTEGER) AS bin
         FROM cohort c0, (VALUES ('severity'), ('mortality')) m(metric), range(0, 4) b),
ch AS (SELECT g.age_band, g.metric, g.bin, CAST(COALESCE(cc.n, 0) AS BIGINT) AS rows
       FROM grid g LEFT JOIN cc ON cc.age_band = g.age_band AND cc.metric = g.metric AND cc.bin = g.bin)"""

COMORBIDITY_HISTOGRAM_SQL = f"WITH {_COHORT_CTE}, {_COMORBIDITY_HIST_PARTS} SELECT * FROM ch"


def age_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-year age bins per band from the band's youngest age, empty bins included."""
    return _cohorts.age_histogram(stored_cohort(spark, source_dir))


# Ages are tenths of a year; differences are taken between decimals, which hold them exactly.
_AGE_HIST_PARTS = """
r AS (SELECT age_band, min(age) AS lo, max(age) AS hi,
             greatest(1, CAST(ceil((max(age)::DECIMAL(9, 1) - min(age)::DECIMAL(9, 1)) / 5) AS INTEGER)) AS nb FROM cohort GROUP BY 1),
v AS (SELECT c.age_band, least(CAST(floor((c.age::DECIMAL(9, 1) - r.lo::DECIMAL(9, 1)) / 5) AS INTEGER), r.nb - 1) AS bin
      FROM cohort c JOIN r ON c.age_band = r.age_band),
n AS (SELECT age_band, bin, count(*) AS n FROM v GROUP BY ALL),
g AS (SELECT age_band, lo, unnest(range(0, nb)) AS bin FROM r),
ah AS (SELECT g.age_band, CAST(g.bin AS INTEGER) AS bin, g.lo + 5.0 * g.bin AS bin_start,
              g.lo + 5.0 * (g.bin + 1) AS bin_end, CAST(COALESCE(n.n, 0) AS BIGINT) AS rows
       FROM g LEFT JOIN n ON n.age_band = g.age_band AND n.bin = g.bin)"""

AGE_HISTOGRAM_SQL = f"WITH {_COHORT_CTE}, {_AGE_HIST_PARTS} SELECT * FROM ah"

# The cohort with both histograms (ch, ah) and the age-bin ranges (r), for queries that place stays in them.
COHORT_HISTOGRAMS_CTE = f"{_COHORT_CTE}, {_COMORBIDITY_HIST_PARTS}, {_AGE_HIST_PARTS}"


def cohort_reference_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each band's population as aligned value arrays in chunks of at most 10,000 stays."""
    return _cohorts.cohort_reference_values(stored_cohort(spark, source_dir))
