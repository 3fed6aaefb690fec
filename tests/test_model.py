"""Balancing, forests, tree votes and AUC on small rows built here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from readmit.model.forest import fit_forest, score_stays, scoring_pipeline
from readmit.model.metrics import auc_by_score_table, auc_roc
from readmit.model.smote import ROWS_PER_BUCKET, _buckets_for, nearest_neighbours, smote_balance, sorted_positions

VEC_SCHEMA = "hadm_id long, features array<double>, label double"


def _rows(spark, data):
    return spark.createDataFrame(data, VEC_SCHEMA)


def _brute_knn_dists(X, k):
    D = ((X[:, None, :] - X[None, :, :]) ** 2).sum(-1)
    np.fill_diagonal(D, np.inf)
    return np.sort(D, axis=1)[:, :k]


def test_nearest_neighbours_exact_with_duplicates(spark):
    rng = random.Random(5)
    data = []
    for i in range(300):
        codes = [float(rng.randint(0, 2)), float(rng.randint(0, 5)), float(rng.randint(0, 2)),
                 float(rng.randint(0, 5)), float(rng.randint(0, 2)), float(rng.randint(0, 5))]
        vec = codes + [rng.choice([1.0, 2.0, 2.5, 3.0]), rng.choice([1.0, 1.5, 4.0]), round(rng.uniform(1, 91), 1)]
        data.append((i, vec, 1.0))
    data += [(1000 + i, data[0][1], 1.0) for i in range(7)]  # one vector repeated on many rows
    df = _rows(spark, data)
    X = np.array([d[1] for d in data])
    want = _brute_knn_dists(X, 5)
    got = {}
    for r in nearest_neighbours(df.select("hadm_id", "features"), 5).collect():
        got.setdefault(r["vkey"], []).append(r["nb_features"])
    by_vec = {}
    for i, d in enumerate(data):
        by_vec.setdefault(tuple(d[1]), i)
    key_of = {}
    for d in data:
        key_of.setdefault(tuple(d[1]), min(x[0] for x in data if tuple(x[1]) == tuple(d[1])))
    for vec, i in by_vec.items():
        nbs = got[key_of[vec]]
        assert len(nbs) == 5
        dists = sorted(float(((np.array(vec) - np.array(n)) ** 2).sum()) for n in nbs)
        assert np.allclose(dists, want[i])


def test_sorted_positions_with_thousands_of_buckets(spark):
    df = spark.range(6000).selectExpr("id", "cast((id * 7919) % 5003 as double) as value")
    got = {r.id: r._pos for r in sorted_positions(df, "value", "id", 3000).collect()}
    want = sorted(range(6000), key=lambda i: (i * 7919 % 5003, i))
    assert got == {i: n for n, i in enumerate(want)}
    assert 10**9 / _buckets_for(10**9) <= ROWS_PER_BUCKET


def test_smote_adds_minority_rows_on_segments(spark):
    rng = random.Random(2)
    neg = [(i, [float(rng.randint(0, 2)), 1.0, 0.0, 2.0, 0.0, 1.0, 2.0, 1.0, 30.0 + i], 0.0) for i in range(20)]
    pos = [(100 + i, [float(i % 3), 2.0, 1.0, float(i), 1.0, 3.0, 1.5, 2.0, 60.0 + 3 * i], 1.0) for i in range(4)]
    bad = [(200, [0.0, 1.0, None, 1.0, 0.0, 1.0, 1.0, 1.0, 50.0], 1.0)]  # a row with a missing feature
    out = smote_balance(_rows(spark, neg + pos + bad), seed=3).collect()
    originals = [r for r in out if not r["is_synthetic"]]
    synthetic = [r for r in out if r["is_synthetic"]]
    assert sorted(r["hadm_id"] for r in originals) == sorted(r[0] for r in neg + pos)
    assert len(synthetic) == 16 and all(r["label"] == 1.0 and r["hadm_id"] is None for r in synthetic)
    P = np.array([p[1] for p in pos])
    for r in synthetic:
        s = np.array(r["features"])
        assert all(float(v).is_integer() for v in s[:6])
        on_segment = False
        for a in range(4):
            for b in range(4):
                if a == b:
                    continue
                d = P[b] - P[a]
                g = np.dot(s[6:] - P[a][6:], d[6:]) / max(np.dot(d[6:], d[6:]), 1e-12)
                est = P[a] + g * d
                est[:6] = np.round(est[:6])
                if -1e-9 <= g <= 1 + 1e-9 and np.allclose(est, s, atol=1e-6):
                    on_segment = True
        assert on_segment


def test_smote_single_minority_row_is_copied(spark):
    neg = [(i, [0.0, 1.0, 0.0, 2.0, 0.0, 1.0, 2.0, 1.0, 30.0 + i], 0.0) for i in range(5)]
    pos = [(99, [1.0, 2.0, 1.0, 3.0, 1.0, 3.0, 1.5, 2.0, 60.0], 1.0)]
    out = smote_balance(_rows(spark, neg + pos)).collect()
    synthetic = [r["features"] for r in out if r["is_synthetic"]]
    assert len(synthetic) == 4 and all(f == pos[0][1] for f in synthetic)


def test_auc_with_ties(spark):
    df = spark.createDataFrame([(0.1, 0.0), (0.5, 0.0), (0.5, 1.0), (0.9, 1.0)], "score double, label double")
    assert auc_by_score_table(df)["auc"] == pytest.approx(0.875)
    assert auc_roc(df)["auc"] == pytest.approx(0.875)
    one_class = spark.createDataFrame([(0.1, 0.0), (0.5, 0.0)], "score double, label double")
    assert auc_by_score_table(one_class)["auc"] is None


def test_auc_computes_each_score_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(i):
        calls.add(1)
        return None if i == 0 else float(i // 2)

    rows = spark.range(100).select(score("id").alias("score"), (F.col("id") % 4 > 1).cast("double").alias("label"))
    found = auc_roc(rows)
    assert calls.value == 100
    # Row 0 has no score; every other pair of rows shares a score and a label.
    pairs = [(i // 2, i % 4 > 1) for i in range(1, 100)]
    wins = [(p > n) + (p == n) / 2 for p, a in pairs if a for n, b in pairs if not b]
    assert found == {"rows": 99, "positives": 50, "auc": pytest.approx(sum(wins) / len(wins))}


def _modelling_rows(spark, n=400, seed=1):
    # Rows made up for the test: the label depends on age only.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        age = round(rng.uniform(20, 90), 1)
        label = 1.0 if age > 65 else 0.0
        rows.append((i, rng.choice(["EMERGENCY", "URGENT", "ELECTIVE"]), rng.choice(["Medicare", "Private"]),
                     rng.choice(["M", "F"]), "white/european", "english", "MARRIED", age,
                     rng.choice([1.0, 2.0]), rng.choice([1.0, 2.0]), label))
    return spark.createDataFrame(
        rows, "hadm_id long, admission_type string, insurance string, gender string, ethn string, lang string, "
              "status string, age double, avg_severity double, avg_mortality double, label double")


def test_forest_learns_planted_signal_and_reloads(spark, scratch):
    from readmit.model.features import feature_vectors

    table = _modelling_rows(spark)
    forest = fit_forest(feature_vectors(table), num_trees=20, max_depth=4, seed=42, categorical=True)
    model = scoring_pipeline(forest)
    scored = score_stays(model, table, keep=["hadm_id", "label"])
    assert auc_by_score_table(scored, "vote_share", "label")["auc"] > 0.9
    for r in scored.collect():
        assert abs(r["vote_share"] * 20 - round(r["vote_share"] * 20)) < 1e-9
    path = f"{scratch}/model-reload"
    model.write().overwrite().save(path)
    again = score_stays(PipelineModel.load(path), table, keep=["hadm_id"])
    assert sorted(scored.select("hadm_id", "vote_share").collect()) == sorted(again.collect())


def test_missing_feature_gives_null_score(spark):
    from readmit.model.features import feature_vectors

    table = _modelling_rows(spark, 100)
    model = scoring_pipeline(fit_forest(feature_vectors(table), 20, 3, 42, True))
    one = table.limit(1).withColumn("age", F.lit(None).cast("double"))
    assert score_stays(model, one).first()["vote_share"] is None
