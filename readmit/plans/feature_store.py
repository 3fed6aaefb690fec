"""The model's features of every stay, stored once and kept current.

An update computes the features from new extracts of the hospital tables and
writes only the stays that are new, changed or gone, as a version of its own.  The
store is the newest row of each stay over the versions since the last full one;
now and then an update writes the whole store again, so that readers never have
to go through many versions.  Scoring reads the store and no raw table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmit.model.features import encode_categories, feature_array
from readmit.model.forest import score_features
from readmit.plans.training_table import stay_features
from readmit.session import dataset_tag, materialize, work_path
from readmit.sources import versioned
from readmit.sources.tables import read_table

MOST_VERSIONS = 10
_STORED = "hadm_id long, features array<double>, change string"


def _versions(spark: SparkSession, base: str) -> list[str]:
    """The committed versions that make up the store, from the last full one on."""
    log = versioned.commits(spark, base)
    entries = sorted((r.version, r.note) for r in log.collect()) if log is not None else []
    full = max((i for i, (_, note) in enumerate(entries) if note == "full"), default=0)
    return [version for version, _ in entries[full:]]


def stored_features(spark: SparkSession, base: str) -> DataFrame:
    """hadm_id and features of every stay in the store."""
    parts = [spark.read.schema(_STORED).parquet(f"{base}/{v}").withColumn("version", F.lit(v)) for v in _versions(spark, base)]
    if not parts:
        return spark.createDataFrame([], _STORED).drop("change")
    rows = parts[0]
    if len(parts) > 1:
        for part in parts[1:]:
            rows = rows.union(part)
        rows = rows.groupBy("hadm_id").agg(F.max_by(F.struct("features", "change"), "version").alias("row")).select("hadm_id", "row.*")
    return rows.where("change != 'gone'").select("hadm_id", "features")


def update_features(spark: SparkSession, base: str, admissions: DataFrame, patients: DataFrame, drg_codes: DataFrame) -> DataFrame:
    """Bring the store up to date with the tables; returns hadm_id, features and change for every stay in them.

    ``change`` is new, changed or same, against what the store held before.
    Stays that the tables lack leave the store.
    """
    encoded = encode_categories(stay_features(admissions, patients, drg_codes))
    fresh = encoded.select("hadm_id", feature_array(encoded).alias("features")).groupBy("hadm_id").agg(F.max("features").alias("features"))
    held = stored_features(spark, base).withColumnRenamed("features", "_held")
    change = (
        F.when(F.col("features").isNull(), "gone").when(F.col("_held").isNull(), "new")
        .when(F.col("features") == F.col("_held"), "same").otherwise("changed")
    )
    compared = materialize(fresh.join(held, "hadm_id", "full").select("hadm_id", F.coalesce("features", "_held").alias("features"), change.alias("change")), "compared-features")
    full = not 0 < len(_versions(spark, base)) < MOST_VERSIONS
    versioned.publish(compared.where("change != 'gone'" if full else "change != 'same'"), base, note="full" if full else "changes")
    return compared.where("change != 'gone'")


def refresh_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Update the folder's own store from its tables; returns the stored features."""
    base = work_path(spark, "features", dataset_tag(source_dir))
    update_features(spark, base, *(read_table(spark, source_dir, t) for t in ("admissions", "patients", "drg_codes")))
    return stored_features(spark, base)


def score_from_store(model: PipelineModel, features: DataFrame, batches: DataFrame) -> DataFrame:
    """Tree-vote risk of every stored stay named in the batch rows, per (batch_id, hadm_id)."""
    pairs = batches.where("hadm_id is not null").select("batch_id", "hadm_id").distinct()
    scored = score_features(model, pairs.join(features, "hadm_id"), ["batch_id", "hadm_id"])
    return scored.withColumnRenamed("vote_share", "readmission_risk")
