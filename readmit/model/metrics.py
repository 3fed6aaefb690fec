"""Area under the ROC curve.

For scores with few distinct values (tree vote shares have at most
``trees + 1``), the rank formula runs on a table with one row per distinct
score: with ``p`` positives and ``n`` negatives at a score and ``cum_n`` the
running total of ``n`` in ascending score order (current score included),

    AUC = sum(p * (cum_n - n / 2)) / (P * N),

the probability that a random positive outscores a random negative, ties
counting half.  For continuous scores Spark's ``BinaryClassificationEvaluator``
(no binning) computes the same value with a distributed sort.  Both return
None when a class is absent.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readmit.session import materialize


def auc_by_score_table(df: DataFrame, score: str = "score", label: str = "label") -> dict:
    """``rows, positives, auc`` from a per-distinct-score table (small when scores are discrete)."""
    data = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
    per_score = data.groupBy(score).agg(
        F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) != 1).alias("n")
    )
    cum = per_score.withColumn("cum_n", F.sum("n").over(Window.orderBy(score).rowsBetween(Window.unboundedPreceding, 0)))
    row = cum.agg(
        F.sum(F.col("p") * (F.col("cum_n") - F.col("n") / F.lit(2.0))).alias("num"),
        F.sum("p").alias("P"), F.sum("n").alias("N"), F.count(F.lit(1)).alias("d"),
    ).first()
    pos, neg = int(row["P"] or 0), int(row["N"] or 0)
    auc = None if pos == 0 or neg == 0 else float(row["num"]) / (pos * neg)
    return {"rows": pos + neg, "positives": pos, "auc": auc}


def auc_roc(df: DataFrame, score: str = "score", label: str = "label") -> dict:
    """``rows, positives, auc`` for any scores; use :func:`auc_by_score_table` for vote shares, which have few values."""
    data = df.select(F.col(score).cast("double").alias("s"), F.col(label).cast("double").alias("y"))
    # The rows of each score are counted and stored, so that a model scores every row only once.
    per_score = materialize(data.groupBy("s").agg(
        F.count_if(F.col("y") == 1).alias("p"), F.count_if(F.col("y") != 1).alias("n")), "score-counts").filter(F.col("s").isNotNull())
    totals = per_score.agg(F.sum("p").alias("pos"), F.sum("n").alias("neg")).first()
    pos, neg = int(totals["pos"] or 0), int(totals["neg"] or 0)
    if pos == 0 or neg == 0:
        return {"rows": pos + neg, "positives": pos, "auc": None}
    weighted = per_score.select("s", F.explode(F.array(
        F.struct(F.lit(1.0).alias("y"), F.col("p").cast("double").alias("w")),
        F.struct(F.lit(0.0).alias("y"), F.col("n").cast("double").alias("w")))).alias("side")).select("s", "side.*").filter("w > 0")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="s", labelCol="y", weightCol="w", metricName="areaUnderROC", numBins=0)
    return {"rows": pos + neg, "positives": pos, "auc": float(evaluator.evaluate(weighted))}
