"""Check the hospital tables against each other and against time before modelling.

Every rule is a condition on a row of one table.  The stays are read once and
carry their patient's and next stay's columns past all of their rules; DRG rows
meet the stays once and are grouped once.  Each offending row is stored under
the name of the rule it breaks, so that it can be traced or left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmit.operators.episodes import with_next_stay
from readmit.operators.patients import one_row_per_patient
from readmit.session import dataset_tag, materialize, work_path
from readmit.sources import versioned
from readmit.sources.tables import read_table

#: Conditions on stays that carry their patient's row and next stay; a null breaks nothing.
STAY_RULES = {
    "no_patient": "_patient is null",
    "ends_before_start": "dischtime < admittime",
    "overlaps_next": "next_admittime < dischtime",
    "after_death": "date(admittime) > date(_patient.dod)",
    "before_birth": "date(admittime) < date(_patient.dob)",
    "death_conflict": "hospital_expire_flag = 1 and _patient.expire_flag = 0",
}
#: Conditions on DRG rows that carry the patient of their stay and the first row with the same values.
DRG_RULES = {
    "no_stay": "_stay is null",
    "other_patient": "_stay.subject_id != subject_id",
    "repeated": "row_id > _first",
}


def _broken(rows: DataFrame, table: str, rules: dict[str, str]) -> DataFrame:
    """rule, table_name and row_id of every row and each rule that it breaks."""
    names = F.array_compact(F.array(*(F.when(F.expr(broken), F.lit(rule)) for rule, broken in rules.items())))
    return rows.select(F.explode(names).alias("rule"), F.lit(table).alias("table_name"), "row_id")


def with_first_copy(rows: DataFrame, key: str) -> DataFrame:
    """Add ``_first``: the least key among rows that equal this one in all other columns, where there are several."""
    others = [c for c in rows.columns if c != key]
    # Written first, so that a row repeated very often can be split over tasks in the join.
    firsts = materialize(rows.groupBy(*others).agg(F.min(key).alias("_first"), F.count("*").alias("_rows")).where("_rows > 1").drop("_rows"), "repeated-rows")
    firsts = firsts.select("_first", *(F.col(c).alias(f"_same_{c}") for c in others))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_same_{c}")) for c in others))
    return rows.join(firsts, same, "left").select(*rows.columns, "_first")


def offending_rows(admissions: DataFrame, patients: DataFrame, drg_codes: DataFrame) -> DataFrame:
    """One row (rule, table_name, row_id) for every rule that a stay or a DRG row breaks."""
    people = one_row_per_patient(patients, ["dob", "dod", "expire_flag"])
    people = people.select("subject_id", F.struct("dob", "dod", "expire_flag").alias("_patient"))
    columns = ["row_id", "subject_id", "hadm_id", "admittime", "dischtime", "hospital_expire_flag"]
    stays = with_next_stay(admissions.select(*columns)).join(people, "subject_id", "left")
    owners = admissions.where("hadm_id is not null").groupBy("hadm_id").agg(F.struct(F.min_by("subject_id", "row_id").alias("subject_id")).alias("_stay"))
    codes = with_first_copy(drg_codes, "row_id").select("row_id", "subject_id", "hadm_id", "_first").join(owners, "hadm_id", "left")
    return _broken(stays, "admissions", STAY_RULES).union(_broken(codes, "drg_codes", DRG_RULES))


def audit_hospital_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of rows that break each rule, 0 included; the rows themselves are stored by table and rule."""
    base = work_path(spark, "audit", dataset_tag(source_dir))
    version = versioned.new_version()
    found = offending_rows(*(read_table(spark, source_dir, t) for t in ("admissions", "patients", "drg_codes")))
    found.write.mode("errorifexists").parquet(f"{base}/{version}")
    stored = spark.read.parquet(f"{base}/{version}")
    versioned.commit(spark, base, version, stored.count())
    rules = [(rule, table) for table, group in (("admissions", STAY_RULES), ("drg_codes", DRG_RULES)) for rule in group]
    counts = stored.groupBy("rule").agg(F.count("*").alias("violations"))
    return spark.createDataFrame(rules, "rule string, table_name string").join(counts, "rule", "left").select(
        "rule", "table_name", F.coalesce("violations", F.lit(0)).alias("violations"))


def audited_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The offending rows that the last audit of the folder stored."""
    base = work_path(spark, "audit", dataset_tag(source_dir))
    return spark.read.parquet(f"{base}/{versioned.latest_version(spark, base)}")


AUDIT_HOSPITAL_TABLES_SQL = """
WITH p AS (FROM patients QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY row_id) = 1),
n AS (SELECT *, lead(admittime) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS following FROM admissions),
s AS (SELECT n.*, p.row_id AS patient, p.dob, p.dod, p.expire_flag FROM n LEFT JOIN p USING (subject_id)),
o AS (SELECT hadm_id, arg_min(subject_id, row_id) AS owner FROM admissions GROUP BY hadm_id),
d AS (SELECT c.*, o.hadm_id AS stay, owner, row_number() OVER (
        PARTITION BY c.subject_id, c.hadm_id, drg_type, drg_code, description, drg_severity, drg_mortality ORDER BY row_id) AS copy
      FROM drg_codes c LEFT JOIN o ON o.hadm_id = c.hadm_id)
SELECT 'no_patient' AS rule, 'admissions' AS table_name, count(*) FILTER (WHERE patient IS NULL) AS violations FROM s
UNION ALL SELECT 'ends_before_start', 'admissions', count(*) FILTER (WHERE dischtime < admittime) FROM s
UNION ALL SELECT 'overlaps_next', 'admissions', count(*) FILTER (WHERE following < dischtime) FROM s
UNION ALL SELECT 'after_death', 'admissions', count(*) FILTER (WHERE CAST(admittime AS DATE) > CAST(dod AS DATE)) FROM s
UNION ALL SELECT 'before_birth', 'admissions', count(*) FILTER (WHERE CAST(admittime AS DATE) < CAST(dob AS DATE)) FROM s
UNION ALL SELECT 'death_conflict', 'admissions', count(*) FILTER (WHERE hospital_expire_flag = 1 AND expire_flag = 0) FROM s
UNION ALL SELECT 'no_stay', 'drg_codes', count(*) FILTER (WHERE stay IS NULL) FROM d
UNION ALL SELECT 'other_patient', 'drg_codes', count(*) FILTER (WHERE owner <> subject_id) FROM d
UNION ALL SELECT 'repeated', 'drg_codes', count(*) FILTER (WHERE copy > 1) FROM d
"""
