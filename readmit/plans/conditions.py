"""Readmissions by condition, compared with what each condition's patient mix leads one to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmit.operators.cohorts import age_band
from readmit.plans.modelling import COHORT_BAND_SQL, training_table
from readmit.plans.sql_fragments import TRAINING_TABLE_CTE
from readmit.session import materialize
from readmit.sources.tables import read_table


def excess_readmissions(training: DataFrame, drg_codes: DataFrame) -> DataFrame:
    """Observed and expected readmissions of each DRG (indirect standardisation).

    A stay is expected to return as often as all stays of its admission type
    and age band do.  It counts once for every distinct code that it has,
    however often a code's row is repeated; spaces around the type don't matter.
    """
    stays = training.select("hadm_id", "label", "admission_type", F.coalesce(age_band(F.col("age")), F.lit("")).alias("band"))
    stays = materialize(stays, "labelled-stays")
    chances = stays.groupBy("admission_type", "band").agg(F.avg("label").alias("chance"))
    conditions = drg_codes.select("hadm_id", F.trim("drg_type").alias("drg_type"), "drg_code").distinct()
    return stays.join(chances, ["admission_type", "band"]).join(conditions, "hadm_id").groupBy("drg_type", "drg_code").agg(
        F.count("*").alias("stays"), F.sum("label").cast("long").alias("readmitted"), F.sum("chance").alias("expected"),
    ).withColumn("excess_ratio", F.when(F.col("expected") > 0, F.col("readmitted") / F.col("expected")))


def excess_readmissions_by_drg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each condition's 30-day readmissions beside the number expected from its patients."""
    return excess_readmissions(training_table(spark, source_dir), read_table(spark, source_dir, "drg_codes"))


EXCESS_READMISSIONS_BY_DRG_SQL = f"""
WITH {TRAINING_TABLE_CTE},
s AS (SELECT hadm_id, label, avg(label) OVER (PARTITION BY admission_type, coalesce({COHORT_BAND_SQL}, '')) AS chance FROM training),
c AS (SELECT DISTINCT hadm_id, trim(drg_type, ' ') AS drg_type, drg_code FROM drg_codes)
SELECT drg_type, drg_code, count(*) AS stays, CAST(sum(label) AS BIGINT) AS readmitted, sum(chance) AS expected,
       CASE WHEN sum(chance) > 0 THEN sum(label) / sum(chance) END AS excess_ratio
FROM s JOIN c USING (hadm_id) GROUP BY ALL
"""
