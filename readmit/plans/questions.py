"""Analysts' own questions to the hospital tables, asked in SQL.

A statement names tables in braces, such as ``{admissions}`` or ``{training}``
(the modelling table), values as ``:name`` and columns as ``IDENTIFIER(:name)``.
Values are bound to the parsed statement as data, so quotes or SQL inside them
change nothing::

    ask(spark, folder, "SELECT count(*) FROM {patients} WHERE gender = :sex", sex="F")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readmit.plans.modelling import training_table
from readmit.plans.sql_fragments import TRAINING_TABLE_CTE
from readmit.sources.tables import read_table

TABLES = ("admissions", "patients", "drg_codes")

READMISSIONS_BY_GROUP = """
SELECT CAST(row_number() OVER (ORDER BY readmission_rate DESC, group_value ASC NULLS LAST) AS INT) AS place, *
FROM (SELECT group_value, count(*) AS stays, count_if(returned) AS readmitted, count_if(returned) / count(*) AS readmission_rate
      FROM (SELECT IDENTIFIER(:group) AS group_value, t.days_to_readmission BETWEEN 1 AND :horizon AS returned
            FROM (SELECT hadm_id, days_to_readmission FROM {training}) t JOIN {admissions} a ON a.hadm_id = t.hadm_id)
      GROUP BY group_value)
"""


def ask(spark: SparkSession, source_dir: str, statement: str, tables: dict[str, DataFrame] | None = None, **values) -> DataFrame:
    """Run a reading statement over the folder's tables, further ``tables`` by name, and the named ``values``.

    A table or value that the statement names but nobody gave is an error, and
    so is any statement that does more than read.
    """
    known = {name: read_table(spark, source_dir, name) for name in TABLES}
    if "{training}" in statement:
        known["training"] = training_table(spark, source_dir)
    # As a subquery the statement can only read.
    return spark.sql(f"SELECT * FROM (\n{statement}\n)", args=values, **{**known, **(tables or {})})


def readmissions_by_group(spark: SparkSession, source_dir: str, group: str = "discharge_location", horizon: int = 30) -> DataFrame:
    """Groups of stays, by any text column of the admissions, ranked by how often their patients return."""
    return ask(spark, source_dir, READMISSIONS_BY_GROUP, group=f"a.{group}", horizon=horizon)


READMISSIONS_BY_GROUP_SQL = f"""
WITH {TRAINING_TABLE_CTE},
g AS (SELECT discharge_location AS group_value, count(*) AS stays, count(*) FILTER (WHERE days_to_readmission BETWEEN 1 AND 30) AS readmitted
      FROM training JOIN admissions USING (hadm_id) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY readmitted / stays DESC, group_value ASC NULLS LAST) AS INTEGER) AS place, *, readmitted / stays AS readmission_rate
FROM g
"""
