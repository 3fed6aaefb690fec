"""Load the raw hospital tables with declared schemas and set aside rows with bad keys.

A row is quarantined when its key is null or when the key occurs on more
than one row of its table (every such row).  Each table is written once,
partitioned by a ``quarantined`` flag, so the clean rows and the
quarantined rows land in separate folders (``quarantined=false`` and
``quarantined=true``) from a single pass; row counts are observed during
that write.  Key counts come from an aggregate joined back on the key; a key
repeated on a large share of the rows is handled by adaptive skew-join
splitting, never by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readmit.operators.patients import attach_demographics
from readmit.session import dataset_tag, work_path
from readmit.sources import versioned
from readmit.sources.exports import scan_export
from readmit.sources.tables import SCHEMAS, TABLE_KEYS, read_table

HOSPITAL_TABLES = ["admissions", "patients", "drg_codes"]


def flag_bad_keys(df: DataFrame, key: str) -> DataFrame:
    """Add ``quarantined``: true for a null key or a key held by more than one row."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_key_rows")).filter(F.col(key).isNotNull())
    flagged = df.join(counts, key, "left")
    bad = F.col(key).isNull() | (F.col("_key_rows") > 1)
    return flagged.select(*df.columns, bad.alias("quarantined"))


def load_table(spark: SparkSession, source_dir: str, name: str, base: str, version: str) -> tuple[int, int, int]:
    """Write one table's clean and quarantined rows; returns (read, written, quarantined)."""
    flagged = flag_bad_keys(read_table(spark, source_dir, name), TABLE_KEYS[name])
    obs = Observation(f"load_{name}")
    observed = flagged.observe(
        obs, F.count(F.lit(1)).alias("read"), F.count_if(F.col("quarantined")).alias("quarantined")
    )
    observed.write.mode("overwrite").partitionBy("quarantined").parquet(f"{base}/{name}/{version}")
    stats = obs.get
    read, bad = int(stats["read"]), int(stats["quarantined"])
    versioned.commit(spark, f"{base}/{name}", version, read - bad, note=f"quarantined={bad}")
    return read, read - bad, bad


def load_hospital_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load admissions, patients and DRG rows; one summary row per table."""
    base = work_path(spark, "loaded", dataset_tag(source_dir))
    version = versioned.new_version()
    rows = [(name, *load_table(spark, source_dir, name, base, version)) for name in HOSPITAL_TABLES]
    return spark.createDataFrame(
        rows, "table_name string, rows_read long, rows_written long, rows_quarantined long"
    )


def load_exports(spark: SparkSession, folder: str, base: str) -> dict[str, DataFrame]:
    """Load the pipe-delimited exports ``<folder>/<table>`` and store them below ``base``.

    Each table is written once, with all columns, its readable rows apart from
    the lines set aside.  Returns the readable rows by table name; the others
    stand in :func:`unreadable_lines`.
    """
    version, loaded = versioned.new_version(), {}
    for name in HOSPITAL_TABLES:
        rows = scan_export(spark, f"{folder}/{name}", name).withColumn("quarantined", F.col("unreadable").isNotNull())
        counts = Observation(f"export_{name}")
        rows = rows.observe(counts, F.count(F.lit(1)).alias("read"), F.count_if("quarantined").alias("unreadable"))
        rows.write.mode("errorifexists").partitionBy("quarantined").parquet(f"{base}/{name}/{version}")
        bad = int(counts.get["unreadable"])
        versioned.commit(spark, f"{base}/{name}", version, int(counts.get["read"]) - bad, note=f"unreadable={bad}")
        loaded[name] = clean_table(spark, base, name, version)
    return loaded


def unreadable_lines(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The lines of the last loaded export of a table that did not fit its columns."""
    version = versioned.latest_version(spark, f"{base}/{name}")
    table = spark.read.schema("unreadable string, quarantined string").parquet(f"{base}/{name}/{version}")
    return table.where("quarantined = 'true'").select("unreadable")


def stays_with_patients(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Each stay's main columns with its patient's gender and birth date, null where there is no patient row."""
    return attach_demographics(admissions, patients).select(
        "hadm_id", "subject_id", "admittime", "dischtime", "deathtime", "admission_type", "insurance", "language", "marital_status",
        "ethnicity", "diagnosis", "hospital_expire_flag", "has_chartevents_data", "gender", "dob")


def _loaded(spark: SparkSession, base: str, name: str, version: str, quarantined: str) -> DataFrame:
    # Read by partition value, since a side without rows has no folder.
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField("quarantined", T.StringType())])
    table = spark.read.schema(schema).parquet(f"{base}/{name}/{version}")
    return table.where(F.col("quarantined") == quarantined).drop("quarantined")


def clean_table(spark: SparkSession, base: str, name: str, version: str) -> DataFrame:
    """The clean rows of a loaded table."""
    return _loaded(spark, base, name, version, "false")


def quarantined_rows(spark: SparkSession, base: str, name: str, version: str) -> DataFrame:
    """The quarantined rows of a loaded table."""
    return _loaded(spark, base, name, version, "true")


LOAD_HOSPITAL_TABLES_SQL = """
SELECT * FROM (
  SELECT 'admissions' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
         CAST(count(*) FILTER (WHERE NOT bad) AS BIGINT) AS rows_written,
         CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS rows_quarantined
  FROM (SELECT hadm_id IS NULL OR count(*) OVER (PARTITION BY hadm_id) > 1 AS bad FROM admissions)
  UNION ALL
  SELECT 'patients', count(*), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad)
  FROM (SELECT subject_id IS NULL OR count(*) OVER (PARTITION BY subject_id) > 1 AS bad FROM patients)
  UNION ALL
  SELECT 'drg_codes', count(*), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad)
  FROM (SELECT row_id IS NULL OR count(*) OVER (PARTITION BY row_id) > 1 AS bad FROM drg_codes)
)
"""
