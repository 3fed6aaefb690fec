"""Model jobs: splits, class balancing, training, tuning, evaluation and scoring.

Storage layout below the shared checkpoint folder (``spark.checkpoint.dir``),
one area per input folder:

* ``splits/<tag>/<version>/split=train|holdout`` -- the stored 90/10 split;
* ``models/<tag>/<version>`` -- the saved ``PipelineModel`` (training
  codebook, vector assembler, forest) plus ``codebook.json``;
* ``scores/<tag>/<version>`` -- bulk scores.

Each area has a commit log (see :mod:`readmit.sources.versioned`); readers
use the newest committed version, so a job never reads a half-written model.
Only model parameters, counts and metrics reach the driver.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from readmit.functions.categories import TRAINING_CODEBOOK, codebook_arity
from readmit.functions.keyed_random import keyed_uniform_sql
from readmit.model.features import encode_categories, feature_array, feature_vectors, is_complete, to_vector
from readmit.model.forest import VEC, fit_forest, forest_probability, score_stays, scoring_pipeline, with_tree_outputs
from readmit.model.metrics import auc_by_score_table, auc_roc
from readmit.model.smote import smote_balance as _smote
from readmit.operators.sampling import with_split
from readmit.plans.sql_fragments import TRAINING_TABLE_CTE
from readmit.plans.training_table import build_training_table, stay_features
from readmit.session import dataset_tag, materialize, work_path
from readmit.sources import versioned
from readmit.sources.tables import TRAINING_TABLE, read_table

SPLIT_SEED = 42
HOLDOUT_WEIGHTS = (0.9, 0.1)
VALIDATION_SEED = 7
VALIDATION_WEIGHTS = (0.8, 0.2)
FOREST_SEED = 42
PRODUCTION_TREES = 20
PRODUCTION_DEPTH = 6
TUNING_DEPTHS = (1, 2, 4, 6, 8, 10, 12, 14)
GRID_TREES = (15, 20, 25)
GRID_DEPTHS = (6, 8, 12)
GRID_REPEATS = 5
FIT_THREADS = 4


def _training_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_training_table(
        read_table(spark, source_dir, "admissions"),
        read_table(spark, source_dir, "patients"),
        read_table(spark, source_dir, "drg_codes"),
    )


def _split_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_split(_training_table(spark, source_dir), HOLDOUT_WEIGHTS, ("train", "holdout"), SPLIT_SEED)


# --- splits -------------------------------------------------------------------

def store_split(spark: SparkSession, source_dir: str) -> str:
    """Write the 90/10 split, one folder per side, and commit it; returns the folder.

    The commit marker records the row count of each side, observed while writing.
    """
    base = work_path(spark, "splits", dataset_tag(source_dir))
    version = versioned.new_version()
    path = f"{base}/{version}"
    obs = Observation(f"split_{version}")
    split = _split_table(spark, source_dir).observe(
        obs, F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "holdout").alias("holdout")
    )
    split.write.mode("overwrite").partitionBy("split").parquet(path)
    sides = obs.get
    versioned.commit(spark, base, version, int(sides["train"]) + int(sides["holdout"]),
                     note=json.dumps({"train": int(sides["train"]), "holdout": int(sides["holdout"])}))
    return path


def split_sizes(spark: SparkSession, split_path: str) -> dict:
    """Rows of each side of a stored split, from its commit marker."""
    base, version = split_path.rsplit("/", 1)
    return json.loads(versioned.commit_entry(spark, base, version)["note"])


def read_split_side(spark: SparkSession, split_path: str, side: str) -> DataFrame:
    return spark.read.schema(TRAINING_TABLE).parquet(f"{split_path}/split={side}")


def split_train_holdout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeatable 90/10 split keyed on the stay; each side is stored in its own folder."""
    path = store_split(spark, source_dir)
    train = read_split_side(spark, path, "train").select("hadm_id", F.lit("train").alias("split"), "label")
    holdout = read_split_side(spark, path, "holdout").select("hadm_id", F.lit("holdout").alias("split"), "label")
    return train.unionByName(holdout)


SPLIT_TRAIN_HOLDOUT_SQL = f"""
WITH {TRAINING_TABLE_CTE}
SELECT hadm_id, CASE WHEN {keyed_uniform_sql(SPLIT_SEED, 'hadm_id')} < {HOLDOUT_WEIGHTS[0]} THEN 'train' ELSE 'holdout' END
       AS split, label
FROM training
"""


def patient_level_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """90/10 split keyed on the patient, so all stays of a patient share a side."""
    table = _training_table(spark, source_dir)
    return with_split(table, HOLDOUT_WEIGHTS, ("train", "holdout"), SPLIT_SEED, key="subject_id").select(
        "hadm_id", "subject_id", "split"
    )


PATIENT_LEVEL_SPLIT_SQL = f"""
WITH {TRAINING_TABLE_CTE}
SELECT hadm_id, subject_id,
       CASE WHEN {keyed_uniform_sql(SPLIT_SEED, 'subject_id')} < {HOLDOUT_WEIGHTS[0]} THEN 'train' ELSE 'holdout' END AS split
FROM training
"""


def _train_side_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encoded training side (hadm_id, features, label), written once for repeated use."""
    train = _split_table(spark, source_dir).filter(F.col("split") == "train").drop("split")
    return materialize(feature_vectors(train), "train-vectors")


# --- balancing ------------------------------------------------------------------

def smote_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The encoded training side balanced with synthetic minority rows."""
    return _smote(_train_side_vectors(spark, source_dir), seed=FOREST_SEED)


# --- production model -------------------------------------------------------------

_MODELS: dict[str, PipelineModel] = {}


def _save_codebook(spark: SparkSession, path: str) -> None:
    """The training codebook beside the model, as one JSON file (values in code order, arity)."""
    arity = codebook_arity()
    book = {name: {"codes_in_order": values, "arity": arity[name]} for name, values in TRAINING_CODEBOOK.items()}
    versioned.write_text(spark, f"{path}/codebook.json", json.dumps(book, indent=1))


def train_readmission_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split 90/10, balance the training side, fit and save the production forest, score the holdout.

    One row: train_rows (before balancing), synthetic_rows, holdout_rows and
    holdout_auc (tree-vote share against the label on the untouched holdout).
    """
    split_path = store_split(spark, source_dir)
    train = read_split_side(spark, split_path, "train")
    holdout = read_split_side(spark, split_path, "holdout")
    balanced = materialize(_smote(feature_vectors(train), seed=FOREST_SEED), "balanced")
    forest = fit_forest(balanced, PRODUCTION_TREES, PRODUCTION_DEPTH, FOREST_SEED, categorical=True)
    pipeline = scoring_pipeline(forest)

    base = work_path(spark, "models", dataset_tag(source_dir))
    version = versioned.new_version()
    pipeline.write().overwrite().save(f"{base}/{version}")
    _save_codebook(spark, f"{base}/{version}")
    versioned.commit(spark, base, version, note=split_path)
    _MODELS[f"{base}/{version}"] = pipeline

    scored = score_stays(pipeline, holdout, keep=["hadm_id", "label"])
    auc = auc_by_score_table(scored, "vote_share", "label")
    counts = balanced.agg(F.count_if(F.col("is_synthetic")).alias("syn")).first()
    sides = split_sizes(spark, split_path)
    row = (sides["train"], int(counts["syn"]), sides["holdout"], auc["auc"])
    return spark.createDataFrame(
        [row], "train_rows long, synthetic_rows long, holdout_rows long, holdout_auc double"
    )


def load_model(spark: SparkSession, source_dir: str, train_if_missing: bool = True) -> tuple[PipelineModel, str]:
    """The newest committed model for this input and the split it was trained on."""
    base = work_path(spark, "models", dataset_tag(source_dir))
    version = versioned.latest_version(spark, base)
    if version is None:
        if not train_if_missing:
            raise FileNotFoundError(f"no model committed under {base}")
        train_readmission_model(spark, source_dir)
        version = versioned.latest_version(spark, base)
    path = f"{base}/{version}"
    if path not in _MODELS:
        _MODELS[path] = PipelineModel.load(path)
    note = versioned.commit_entry(spark, base, version)["note"]
    return _MODELS[path], note


def holdout_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """AUC of the saved model's tree votes on the stored, unbalanced holdout."""
    model, split_path = load_model(spark, source_dir)
    holdout = read_split_side(spark, split_path, "holdout")
    scored = score_stays(model, holdout, keep=["hadm_id", "label"])
    auc = auc_by_score_table(scored, "vote_share", "label")
    counts = holdout.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1.0).alias("pos")).first()
    return spark.createDataFrame(
        [(int(counts["rows"]), int(counts["pos"]), auc["auc"])], "rows long, positives long, auc double"
    )


# --- scoring ------------------------------------------------------------------------

def _batch_stays(spark: SparkSession, source_dir: str, batches: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Distinct known (batch_id, hadm_id) pairs and the admissions rows of their stays."""
    batches = read_table(spark, source_dir, "discharge_batches") if batches is None else batches
    admissions = read_table(spark, source_dir, "admissions")
    pairs = batches.filter(F.col("hadm_id").isNotNull()).select("batch_id", "hadm_id").distinct()
    # An inner join (then a distinct on its small result) lets Spark broadcast
    # the batch side; a semi-join could only build on the large stays table.
    known_ids = pairs.select("hadm_id").distinct().join(admissions.select("hadm_id"), "hadm_id").distinct()
    known = pairs.join(known_ids, "hadm_id")
    stays = admissions.join(known_ids, "hadm_id", "left_semi")
    return known, stays


def _features_for(spark: SparkSession, source_dir: str, admissions: DataFrame, few: bool = False) -> DataFrame:
    return stay_features(admissions, read_table(spark, source_dir, "patients"), read_table(spark, source_dir, "drg_codes"), few)


def score_batches(spark: SparkSession, source_dir: str, batches: DataFrame,
                  model: PipelineModel | None = None) -> DataFrame:
    """Tree-vote risk of every known stay in the given batch rows, per (batch_id, hadm_id).

    Each distinct stay is scored once and the score is joined back to its
    batches by ``hadm_id``; stays with a missing feature keep a null score.
    ``model`` defaults to the newest saved model for this input.
    """
    if model is None:
        model, _ = load_model(spark, source_dir)
    known, stays = _batch_stays(spark, source_dir, batches)
    scores = score_stays(model, _features_for(spark, source_dir, stays, few=True))
    return known.join(scores, "hadm_id", "left").select(
        "batch_id", "hadm_id", F.col("vote_share").alias("readmission_risk")
    )


def score_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tree-vote risk of every known stay named in the discharge batches, per batch."""
    return score_batches(spark, source_dir, read_table(spark, source_dir, "discharge_batches"))


def bulk_score_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every stay in the admissions table and store the scores as a new table version."""
    model, _ = load_model(spark, source_dir)
    admissions = read_table(spark, source_dir, "admissions")
    scores = score_stays(model, _features_for(spark, source_dir, admissions)).select(
        "hadm_id", F.col("vote_share").alias("readmission_risk")
    )
    base = work_path(spark, "scores", dataset_tag(source_dir))
    version, _ = versioned.publish(scores, base)
    return spark.read.parquet(f"{base}/{version}")


def score_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Averaged class-1 probability of the saved forest beside the served vote share."""
    model, _ = load_model(spark, source_dir)
    admissions = read_table(spark, source_dir, "admissions")
    scored = score_stays(model, _features_for(spark, source_dir, admissions), probability=True)
    return scored.select("hadm_id", "probability", "vote_share")


def scoring_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine-feature vector of every known stay in the batches, computed as in training."""
    known, stays = _batch_stays(spark, source_dir)
    encoded = encode_categories(_features_for(spark, source_dir, stays, few=True))
    feats = encoded.select("hadm_id", feature_array(encoded).alias("features"))
    return known.join(feats, "hadm_id", "left").select(
        "batch_id", "hadm_id", "features", F.forall("features", lambda x: x.isNotNull()).alias("complete")
    )


# --- tuning ---------------------------------------------------------------------------

def _validation_split(spark: SparkSession, source_dir: str, seed: int = VALIDATION_SEED) -> tuple[DataFrame, DataFrame]:
    rows = _train_side_vectors(spark, source_dir).filter(is_complete(F.col("features")))
    split = materialize(with_split(rows, VALIDATION_WEIGHTS, ("fit", "check"), seed), "validation-split")
    return split.filter(F.col("split") == "fit").drop("split"), split.filter(F.col("split") == "check").drop("split")


def _probability_auc(forest, rows: DataFrame) -> float | None:
    scored = forest_probability(forest, to_vector(rows, "features", VEC, categorical=False))
    return auc_roc(scored, "probability_1", "label")["auc"]


def train_default_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default forest (20 trees, depth 5, 32 bins, gini, continuous features) and its validation AUC."""
    fit_rows, check_rows = _validation_split(spark, source_dir)
    forest = fit_forest(fit_rows, 20, 5, FOREST_SEED, categorical=False)
    auc = _probability_auc(forest, check_rows)
    return spark.createDataFrame(
        [(fit_rows.count(), check_rows.count(), auc)], "train_rows long, validation_rows long, validation_auc double"
    )


def tune_forest_depth(spark: SparkSession, source_dir: str, depths=TUNING_DEPTHS) -> DataFrame:
    """Train and validation AUC of a 20-tree forest at each depth, on one shared split."""
    fit_rows, check_rows = _validation_split(spark, source_dir)

    def one(depth: int):
        forest = fit_forest(fit_rows, 20, depth, FOREST_SEED, categorical=False)
        return depth, _probability_auc(forest, fit_rows), _probability_auc(forest, check_rows)

    with ThreadPoolExecutor(FIT_THREADS) as pool:
        results = list(pool.map(one, depths))
    best = max(results, key=lambda r: ((r[2] if r[2] is not None else -1.0), -r[0]))[0]
    rows = [(d, tr, te, d == best) for d, tr, te in results]
    return spark.createDataFrame(rows, "max_depth int, train_auc double, test_auc double, is_best boolean")


def grid_search_forest(
    spark: SparkSession, source_dir: str, trees=GRID_TREES, depths=GRID_DEPTHS, repeats: int = GRID_REPEATS,
) -> DataFrame:
    """Mean validation AUC over repeated 80/20 splits for each (trees, depth); only the fit side is balanced.

    The splits and their balanced fit sides are shared by every grid point.
    The mean is null when a repeat's validation side holds one class only.
    """
    base = _train_side_vectors(spark, source_dir).filter(is_complete(F.col("features")))

    def prepare_repeat(r: int):
        split = materialize(with_split(base, VALIDATION_WEIGHTS, ("fit", "check"), seed=f"grid-{r}"), "grid-split")
        fit_side = split.filter(F.col("split") == "fit").drop("split")
        check_side = split.filter(F.col("split") == "check").drop("split")
        return r, materialize(_smote(fit_side, seed=FOREST_SEED + r), "grid-balanced"), check_side

    with ThreadPoolExecutor(FIT_THREADS) as pool:
        prepared = list(pool.map(prepare_repeat, range(repeats)))
    jobs = [(r, t, d, balanced, check_side) for r, balanced, check_side in prepared for t in trees for d in depths]

    def one(job):
        r, t, d, balanced, check_side = job
        forest = fit_forest(balanced, t, d, FOREST_SEED + r, categorical=False)
        vec = to_vector(check_side, "features", VEC, categorical=False)
        out, _, probs = with_tree_outputs(forest, vec, VEC, votes=False, probabilities=True)
        mean = sum((F.col(c) for c in probs), F.lit(0.0)) / F.lit(float(t))
        return t, d, auc_roc(out.select("label", mean.alias("p")), "p", "label")["auc"]

    with ThreadPoolExecutor(FIT_THREADS) as pool:
        results = list(pool.map(one, jobs))
    rows = []
    for t in trees:
        for d in depths:
            vals = [auc for tt, dd, auc in results if (tt, dd) == (t, d)]
            rows.append((t, d, repeats, None if None in vals else sum(vals) / len(vals)))
    return spark.createDataFrame(rows, "num_trees int, max_depth int, repeats int, mean_auc double")


__all__ = [
    "split_train_holdout", "patient_level_split", "smote_balance", "train_readmission_model",
    "load_model", "holdout_evaluation", "score_batches", "score_admissions", "bulk_score_stays", "score_probability",
    "scoring_features", "train_default_forest", "tune_forest_depth", "grid_search_forest",
]
