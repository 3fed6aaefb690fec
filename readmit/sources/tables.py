"""Declared schemas and readers for the hospital tables.

Every reader declares its schema instead of inferring it: inference costs an
extra pass over the data and guesses types differently between files.  Names
are lower snake case; times are ``timestamp_ntz`` (wall-clock time without a
zone); ``''`` and null stay distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S, TS, D = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampNTZType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ADMISSIONS = _schema(
    ("row_id", L), ("subject_id", L), ("hadm_id", L),
    ("admittime", TS), ("dischtime", TS), ("deathtime", TS),
    ("admission_type", S), ("admission_location", S), ("discharge_location", S),
    ("insurance", S), ("language", S), ("religion", S), ("marital_status", S),
    ("ethnicity", S), ("edregtime", TS), ("edouttime", TS), ("diagnosis", S),
    ("hospital_expire_flag", I), ("has_ioevents_data", I), ("has_chartevents_data", I),
)

PATIENTS = _schema(
    ("row_id", L), ("subject_id", L), ("gender", S), ("dob", TS),
    ("dod", TS), ("dod_hosp", TS), ("dod_ssn", TS), ("expire_flag", I),
)

DRG_CODES = _schema(
    ("row_id", L), ("subject_id", L), ("hadm_id", L), ("drg_type", S),
    ("drg_code", S), ("description", S), ("drg_severity", I), ("drg_mortality", I),
)

DISCHARGE_BATCHES = _schema(("batch_id", L), ("requested_at", TS), ("hadm_id", L))

RECORD_DOCS = _schema(("doc_id", L), ("batch_id", L), ("received_at", TS), ("body", S))

SCHEMAS: dict[str, T.StructType] = {
    "admissions": ADMISSIONS,
    "patients": PATIENTS,
    "drg_codes": DRG_CODES,
    "discharge_batches": DISCHARGE_BATCHES,
    "record_docs": RECORD_DOCS,
}

# Key column of each raw table, used to set aside rows with a missing or
# repeated key when loading.
TABLE_KEYS = {"admissions": "hadm_id", "patients": "subject_id", "drg_codes": "row_id"}

# The modelling table (one row per eligible adult stay of a living patient).
TRAINING_TABLE = _schema(
    ("hadm_id", L), ("subject_id", L), ("admission_type", S), ("insurance", S),
    ("gender", S), ("ethn", S), ("lang", S), ("status", S), ("age", D),
    ("avg_severity", D), ("avg_mortality", D), ("days_to_readmission", I), ("label", D),
)


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one of the hospital tables from ``source_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class HospitalTables:
    """Lazy handles on the tables of one input folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.source_dir, name)
        raise AttributeError(name)
