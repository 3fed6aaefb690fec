"""Record documents: JSON envelopes ``{"count": n, "documents": [{"hadm_id": id, "patientInfo": {...}}]}``.

Documents are parsed with a declared schema by ``from_json`` (malformed text
gives nulls, never a failed job).  Times inside ``patientInfo`` are text in
either of two forms and are parsed by
:func:`readmit.functions.times.parse_record_time`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readmit.functions.ages import age_at_admission
from readmit.functions.times import parse_record_time

PATIENT_INFO = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("admission_type", T.StringType()),
    T.StructField("diagnosis", T.StringType()),
    T.StructField("insurance", T.StringType()),
    T.StructField("ethnicity", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("admittime", T.StringType()),
    T.StructField("dischtime", T.StringType()),
    T.StructField("dob", T.StringType()),
    T.StructField("readmissionRisk", T.DoubleType()),
])

ENVELOPE = T.StructType([
    T.StructField("count", T.LongType()),
    T.StructField("documents", T.ArrayType(T.StructType([
        T.StructField("hadm_id", T.LongType()),
        T.StructField("patientInfo", PATIENT_INFO),
    ]))),
])

STRING_FIELDS = ["admission_type", "diagnosis", "insurance", "ethnicity", "language", "marital_status", "gender"]

# Columns of a worklist record (the snapshot and the history table).
RECORD_COLUMNS = [
    "hadm_id", "subject_id", *STRING_FIELDS, "admittime", "dischtime", "dob", "age", "readmission_risk",
]


def parsed(record_docs: DataFrame) -> DataFrame:
    """Add ``env``: the parsed envelope of ``body``."""
    return record_docs.withColumn("env", F.from_json(F.col("body"), ENVELOPE))


def entries(record_docs: DataFrame) -> DataFrame:
    """One row per document entry: doc columns, ``declared_count``, ``entry_count``, ``hadm_id``, ``info``."""
    docs = parsed(record_docs)
    return docs.select(
        "doc_id", "batch_id", "received_at",
        F.col("env.count").alias("declared_count"),
        F.size(F.coalesce(F.col("env.documents"), F.array())).alias("entry_count"),
        F.explode(F.col("env.documents")).alias("e"),
    ).select(
        "doc_id", "batch_id", "received_at", "declared_count", "entry_count",
        F.col("e.hadm_id").alias("hadm_id"), F.col("e.patientInfo").alias("info"),
    )


def record_fields(info: str = "info") -> list[Column]:
    """Typed worklist fields from a ``patientInfo`` struct column (hadm_id excluded)."""
    admit = parse_record_time(F.col(f"{info}.admittime"))
    dob = parse_record_time(F.col(f"{info}.dob"))
    return [
        F.col(f"{info}.subject_id").alias("subject_id"),
        *[F.col(f"{info}.{c}").alias(c) for c in STRING_FIELDS],
        admit.alias("admittime"),
        parse_record_time(F.col(f"{info}.dischtime")).alias("dischtime"),
        dob.alias("dob"),
        age_at_admission(dob, admit, "record").alias("age"),
        F.col(f"{info}.readmissionRisk").alias("readmission_risk"),
    ]


def flatten(record_docs: DataFrame) -> DataFrame:
    """One typed row per (doc_id, hadm_id); re-sent copies of a document add nothing.

    The dedupe is a hash aggregate with map-side combine, so many copies of
    one document collapse inside each task before the shuffle.
    """
    rows = entries(record_docs).select(
        "doc_id", "batch_id", "received_at", "hadm_id", *record_fields(), "declared_count", "entry_count"
    )
    return rows.dropDuplicates(["doc_id", "hadm_id"])


def documents_with_wrong_count(record_docs: DataFrame) -> DataFrame:
    """Documents whose declared count differs from their number of entries."""
    docs = parsed(record_docs).select(
        "doc_id", "batch_id", "received_at",
        F.col("env.count").alias("declared_count"),
        F.size(F.coalesce(F.col("env.documents"), F.array())).cast("long").alias("entries"),
    )
    return docs.filter(~F.col("declared_count").eqNullSafe(F.col("entries"))).dropDuplicates(["doc_id"])
