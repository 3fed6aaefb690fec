"""Random forests: fitting, the saved scoring pipeline, tree votes and class probability.

Two scores come from one forest and are kept apart:

* ``vote_share`` -- the share of trees whose leaf predicts class 1.  This
  is the served readmission risk; with 20 trees it is a multiple of 1/20.
* ``probability`` -- the mean over trees of each leaf's class-1 share, the
  forest's own ``probability`` column, used while tuning.

Votes are computed by running each tree of the fitted model as its own
transformer (JVM-side, no Python UDF); the plan grows with the number of
trees, which is fine for forests of tens of trees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readmit.model.features import assembler_stage, encoder_stage, is_complete, to_vector

VEC = "features_vec"


def fit_forest(
    rows: DataFrame,
    num_trees: int = 20,
    max_depth: int = 6,
    seed: int = 42,
    categorical: bool = True,
    max_bins: int = 32,
    impurity: str = "gini",
    extra: Sequence[str] = (),
) -> RandomForestClassificationModel:
    """Fit a forest on ``features`` (array of 9 doubles, then those named in ``extra``) and ``label``.

    With ``categorical`` the six codes are nominal features (arity from the
    codebook); otherwise every feature is treated as continuous.
    """
    # Declaring the label binary spares the classifier a pass to count classes.
    label = F.col("label").cast("double").alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}})
    data = to_vector(rows.select("features", label), "features", VEC, categorical, extra)
    # With each row's tree nodes cached, a new level need not walk the rows down from the root again.
    rf = RandomForestClassifier(
        featuresCol=VEC, labelCol="label", numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins,
        impurity=impurity, seed=seed, cacheNodeIds=True,
    )
    return rf.fit(data)


def scoring_pipeline(forest: RandomForestClassificationModel) -> PipelineModel:
    """The saved model: training codebook, vector assembler and the forest, as one pipeline."""
    return PipelineModel(stages=[encoder_stage(), assembler_stage(VEC), forest.setFeaturesCol(VEC)])


def _forest_of(model: PipelineModel | RandomForestClassificationModel) -> RandomForestClassificationModel:
    return model.stages[-1] if isinstance(model, PipelineModel) else model


def prepare(model: PipelineModel, stays: DataFrame) -> DataFrame:
    """Run the encoder and assembler stages of a saved pipeline (the forest is applied separately)."""
    out = stays
    for stage in model.stages[:-1]:
        out = stage.transform(out)
    return out


def with_tree_outputs(
    forest: RandomForestClassificationModel, df: DataFrame, vec_col: str = VEC,
    votes: bool = True, probabilities: bool = False, prefix: str = "_t",
) -> tuple[DataFrame, list[str], list[str]]:
    """Append one prediction (and optionally one class-1 probability) column per tree."""
    vote_cols, prob_cols = [], []
    out = df
    for i, tree in enumerate(forest.trees):
        tree.setFeaturesCol(vec_col).setRawPredictionCol("")
        pred = f"{prefix}{i}_vote"
        prob = f"{prefix}{i}_prob"
        tree.setPredictionCol(pred if votes else "")
        tree.setProbabilityCol(prob if probabilities else "")
        out = tree.transform(out)
        if votes:
            vote_cols.append(pred)
        if probabilities:
            out = out.withColumn(prob, vector_to_array(F.col(prob))[1])
            prob_cols.append(prob)
    return out, vote_cols, prob_cols


def _mean(cols: list[str]):
    total = None
    for c in cols:
        total = F.col(c) if total is None else total + F.col(c)
    return total / F.lit(float(len(cols)))


def vote_share(model: PipelineModel | RandomForestClassificationModel, prepared: DataFrame,
               vec_col: str = VEC, out_col: str = "vote_share") -> DataFrame:
    """Share of trees voting class 1, for rows that already carry the feature vector."""
    forest = _forest_of(model)
    out, votes, _ = with_tree_outputs(forest, prepared, vec_col)
    return out.withColumn(out_col, _mean(votes)).drop(*votes)


def forest_probability(model: PipelineModel | RandomForestClassificationModel, prepared: DataFrame,
                       vec_col: str = VEC, out_col: str = "probability_1") -> DataFrame:
    """The forest's averaged class-1 probability."""
    forest = _forest_of(model).copy()
    forest.setFeaturesCol(vec_col).setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_prob")
    out = forest.transform(prepared)
    return out.withColumn(out_col, vector_to_array(F.col("_prob"))[1]).drop("_prob")


def features_complete(vec_col: str = VEC):
    """True when the assembled vector has no NaN (a null input feature)."""
    return F.forall(vector_to_array(F.col(vec_col)), lambda x: ~F.isnan(x))


def score_stays(model: PipelineModel, stays: DataFrame, keep: list[str] | None = None,
                probability: bool = False) -> DataFrame:
    """Score stays that carry the raw feature columns; incomplete rows get null scores.

    Output: ``keep`` columns (default ``hadm_id``), ``vote_share`` and, with
    ``probability``, ``probability``.
    """
    keep = keep or ["hadm_id"]
    prepared = prepare(model, stays).withColumn("_complete", features_complete())
    scored = vote_share(model, prepared)
    cols = [*keep, F.when(F.col("_complete"), F.col("vote_share")).alias("vote_share")]
    if probability:
        scored = forest_probability(model, scored)
        cols.append(F.when(F.col("_complete"), F.col("probability_1")).alias("probability"))
    return scored.select(*cols)


def score_features(model: PipelineModel | RandomForestClassificationModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and ``vote_share`` of rows that carry encoded ``features``; incomplete rows get null."""
    numbers = F.transform("features", lambda x: F.coalesce(x, F.lit(float("nan"))))
    ready = rows.select(*keep, is_complete(F.col("features")).alias("_complete"), array_to_vector(numbers).alias(VEC))
    return vote_share(model, ready).select(*keep, F.when(F.col("_complete"), F.col("vote_share")).alias("vote_share"))
