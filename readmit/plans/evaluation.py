"""What the saved model's scores mean in practice, measured on the untouched holdout.

All figures come from one small table: how many holdout stays of either label got
each number of tree votes.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readmit.functions.keyed_random import keyed_uniform
from readmit.model.forest import score_stays
from readmit.operators.cohorts import age_band
from readmit.plans.model_jobs import bulk_score_stays, load_model, read_split_side
from readmit.session import dataset_tag, materialize, work_path
from readmit.sources import versioned

ATTRIBUTES = ["gender", "ethn", "lang", "status", "insurance", "admission_type", "age_band"]
CALIBRATION_SEED = "calibration"
_LABELS = {"p": "count_if(label = 1)", "n": "count_if(label != 1)"}


def _label_counts() -> list[Column]:
    return [F.expr(count).alias(name) for name, count in _LABELS.items()]


def _holdout_votes(spark: SparkSession, source_dir: str, keep: list[str]) -> tuple[DataFrame, int]:
    """The holdout's ``keep`` columns with the number of trees that vote 1 (null without a score), and the number of trees."""
    model, split = load_model(spark, source_dir)
    trees = model.stages[-1].getNumTrees
    holdout = read_split_side(spark, split, "holdout").withColumn("age_band", age_band(F.col("age")))
    scored = score_stays(model, holdout, keep=keep)
    return scored.withColumn("votes", F.round(F.col("vote_share") * trees).cast("int")).drop("vote_share"), trees


def _every_vote(spark: SparkSession, trees: int) -> DataFrame:
    return spark.range(trees + 1).select(F.col("id").cast("int").alias("votes"))


def thresholds(votes: DataFrame, trees: int) -> DataFrame:
    """Confusion counts of every cut-off from rows (votes, label); rows without votes are never flagged."""
    counts = votes.groupBy("votes").agg(*_label_counts())
    grid = _every_vote(votes.sparkSession, trees).join(counts, "votes", "full")
    # A few dozen rows: one per number of votes, and one for stays without a score.
    flagged = Window.orderBy(F.desc_nulls_last("votes"))
    everyone = Window.partitionBy(F.lit(0))
    zero = F.lit(0).cast("long")
    caught = grid.select(
        "votes", (F.col("votes") / F.lit(float(trees))).alias("threshold"),
        F.coalesce(F.sum("p").over(flagged), zero).alias("true_positives"), F.coalesce(F.sum("n").over(flagged), zero).alias("false_positives"),
        F.coalesce(F.sum("p").over(everyone), zero).alias("_p"), F.coalesce(F.sum("n").over(everyone), zero).alias("_n"),
    ).where("votes is not null")
    found, alarms = F.col("true_positives"), F.col("true_positives") + F.col("false_positives")
    return caught.select(
        "votes", "threshold", "true_positives", "false_positives", (F.col("_p") - found).alias("false_negatives"),
        (F.col("_n") - F.col("false_positives")).alias("true_negatives"),
        F.when(alarms > 0, found / alarms).alias("precision"), F.when(F.col("_p") > 0, found / F.col("_p")).alias("recall"))


def intervention_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each risk cut-off would flag, catch and miss on the holdout, to choose when staff step in."""
    votes, trees = _holdout_votes(spark, source_dir, ["label"])
    return thresholds(votes, trees)


def group_quality(votes: DataFrame, trees: int, attributes: list[str]) -> DataFrame:
    """Scores and errors of every value of every attribute, from scored rows (votes, label, attributes)."""
    values = F.explode(F.array(*(F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("group_value")) for a in attributes)))
    counts = votes.where("votes is not null").select("votes", "label", values.alias("g")).groupBy("g", "votes").agg(*_label_counts())
    below = F.sum("n").over(Window.partitionBy("g").orderBy("votes")) - F.col("n") / 2
    high = F.col("votes") * 2 > trees
    total = counts.withColumn("wins", F.col("p") * below).groupBy("g").agg(
        F.sum("p").alias("p"), F.sum("n").alias("n"), F.sum("wins").alias("wins"), F.sum(F.col("votes") * (F.col("p") + F.col("n"))).alias("votes"),
        F.sum(F.when(~high, F.col("p")).otherwise(0)).alias("missed"), F.sum(F.when(high, F.col("n")).otherwise(0)).alias("alarms"))
    p, n = F.col("p"), F.col("n")
    return total.select(
        "g.*", (p + n).alias("stays"), p.alias("readmitted"), (F.col("votes") / trees / (p + n)).alias("mean_risk"),
        F.when((p > 0) & (n > 0), F.col("wins") / (p * n)).alias("auc"), F.when(p > 0, F.col("missed") / p).alias("missed_share"),
        F.when(n > 0, F.col("alarms") / n).alias("false_alarm_share"))


def audit_model_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the saved model serves all patient groups equally well: errors and AUC per group on the holdout."""
    votes, trees = _holdout_votes(spark, source_dir, ["label", *ATTRIBUTES])
    return group_quality(votes, trees, ATTRIBUTES)


def calibrate(votes: DataFrame, trees: int):
    """Observed readmissions by votes in a fitting and a checking half, and the non-falling curve that fits the former best.

    Takes scored rows (hadm_id, votes, label).  Returns the table and the fitted
    model, which is None when the fitting half is empty.
    """
    fit = keyed_uniform(CALIBRATION_SEED, F.col("hadm_id")) < 0.5
    halves = {"fit": fit, "check": ~fit}
    counts = votes.where("votes is not null").groupBy("votes").agg(
        *(c for name, half in halves.items() for c in (F.count_if(half).alias(f"{name}_stays"), F.count_if(half & (F.col("label") == 1)).alias(f"{name}_readmitted"))))
    table = materialize(_every_vote(votes.sparkSession, trees).join(counts, "votes", "left").na.fill(0), "votes")
    seen = table.where("fit_stays > 0").select(
        F.col("votes").cast("double").alias("at"), (F.col("fit_readmitted") / F.col("fit_stays")).alias("share"), F.col("fit_stays").cast("double").alias("weight"))
    if seen.isEmpty():
        return table.withColumn("calibrated_risk", F.lit(None).cast("double")), None
    curve = IsotonicRegression(featuresCol="at", labelCol="share", weightCol="weight", predictionCol="fitted").fit(seen)
    fitted = curve.transform(table.withColumn("at", F.col("votes").cast("double")))
    known = F.when(F.col("fit_stays") > 0, F.col("fitted"))
    lower = F.last(known, ignorenulls=True).over(Window.orderBy("votes"))
    higher = F.first(known, ignorenulls=True).over(Window.orderBy("votes").rowsBetween(0, Window.unboundedFollowing))
    return fitted.withColumn("calibrated_risk", F.coalesce(lower, higher)).drop("at", "fitted"), curve


def calibrate_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chance of readmission behind each number of votes; saved beside the model and applied to every stay.

    The saved model learned from balanced classes, so its vote share is far
    above the real chance.
    """
    votes, trees = _holdout_votes(spark, source_dir, ["hadm_id", "label"])
    table, curve = calibrate(votes, trees)
    table = materialize(table.withColumn("served_risk", F.col("votes") / F.lit(float(trees))), "calibration")
    base = work_path(spark, "models", dataset_tag(source_dir))
    version = versioned.new_version()
    beside = f"{base}/{versioned.latest_version(spark, base)}/calibration-{version}"
    table.write.parquet(f"{beside}/table")
    if curve is not None:
        curve.write().save(f"{beside}/curve")
    scores = bulk_score_stays(spark, source_dir).withColumn("votes", F.round(F.col("readmission_risk") * trees).cast("int"))
    risks = scores.join(table.select("votes", "calibrated_risk"), "votes", "left").select("hadm_id", "readmission_risk", "calibrated_risk")
    versioned.publish(risks, work_path(spark, "calibrated-scores", dataset_tag(source_dir)))
    return table.select("votes", "served_risk", "fit_stays", "fit_readmitted", "calibrated_risk", "check_stays", "check_readmitted")
