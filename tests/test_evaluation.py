"""Thresholds, group figures and calibration from made-up votes, against plain versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from readmit.functions.keyed_random import keyed_uniform
from readmit.plans import evaluation

TREES = 10
rng = random.Random(8)


@pytest.fixture(scope="module")
def rows():
    out = [(i, rng.choice([0, 1, 2, 3, 5, 8, 10]), rng.choice("ABC")) for i in range(400)]
    rows = [(i, v, float(rng.random() < 0.1 + v / 15), g if i % 9 else None) for i, v, g in out]
    return rows + [(900, None, 1.0, "A"), (901, None, 0.0, "B"), (902, 4, 1.0, "only")]


@pytest.fixture(scope="module")
def votes(spark, rows):
    return spark.createDataFrame(rows, "hadm_id long, votes int, label double, ward string")


def test_every_threshold_counts_all_stays(votes, rows):
    found = {r.votes: r for r in evaluation.thresholds(votes, TREES).collect()}
    assert sorted(found) == list(range(TREES + 1))
    for cut, r in found.items():
        flagged = [label for _, v, label, _ in rows if v is not None and v >= cut]
        hits, positives = flagged.count(1.0), sum(row[2] == 1 for row in rows)
        assert (r.true_positives, r.false_positives) == (hits, len(flagged) - hits)
        assert r.true_positives + r.false_positives + r.false_negatives + r.true_negatives == len(rows)
        assert r.recall == hits / positives and r.precision == (hits / len(flagged) if flagged else None) and r.threshold == cut / TREES


def test_no_holdout_gives_zero_counts(votes):
    found = evaluation.thresholds(votes.limit(0), TREES).collect()
    assert len(found) == TREES + 1 and {(r.true_positives, r.true_negatives, r.precision, r.recall) for r in found} == {(0, 0, None, None)}


def test_groups_equal_pairwise_counts(votes, rows):
    found = {r.group_value: r for r in evaluation.group_quality(votes, TREES, ["ward"]).collect()}
    assert set(found) == {"A", "B", "C", None, "only"}
    for group, r in found.items():
        scored = [(v, label) for _, v, label, g in rows if g == group and v is not None]
        yes, no = [v for v, label in scored if label == 1], [v for v, label in scored if label != 1]
        wins = sum((a > b) + (a == b) / 2 for a in yes for b in no)
        assert r.stays == len(scored) and r.mean_risk == pytest.approx(sum(v for v, _ in scored) / TREES / len(scored))
        assert r.auc == (pytest.approx(wins / len(yes) / len(no)) if yes and no else None)
        assert r.missed_share == (pytest.approx(sum(v <= 5 for v in yes) / len(yes)) if yes else None)
        assert r.false_alarm_share == (pytest.approx(sum(v > 5 for v in no) / len(no)) if no else None)


def test_calibration_is_the_best_rising_curve(spark, votes, rows):
    table, curve = evaluation.calibrate(votes, TREES)
    found = sorted(table.collect(), key=lambda r: r.votes)
    fit = {r.hadm_id for r in votes.where(keyed_uniform(evaluation.CALIBRATION_SEED, F.col("hadm_id")) < 0.5).collect()}
    seen = {}
    for i, v, label, _ in rows:
        if i in fit and v is not None:
            seen.setdefault(v, []).append(label)
    # The value at a point is the greatest least mean over ranges that start before and end after it.
    mean = lambda a, b: sum(sum(y) for v, y in seen.items() if a <= v <= b) / sum(len(y) for v, y in seen.items() if a <= v <= b)
    for v in seen:
        best = max(min(mean(a, b) for b in seen if b >= v) for a in seen if a <= v)
        assert found[v].calibrated_risk == pytest.approx(best)
    assert found[6].calibrated_risk == found[5].calibrated_risk and found[9].calibrated_risk == found[8].calibrated_risk
    assert sum(r.fit_stays * r.calibrated_risk for r in found) == pytest.approx(sum(r.fit_readmitted for r in found))
    empty, none = evaluation.calibrate(votes.limit(0), TREES)
    assert none is None and empty.where("calibrated_risk is null").count() == TREES + 1
