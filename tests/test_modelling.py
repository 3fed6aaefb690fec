"""Jobs over the modelling table against brute-force SQL in DuckDB."""

from __future__ import annotations

from collections import Counter

import pytest

from readmit.plans import modelling
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, sf_dir

CASES = [
    (modelling.build_training_table, modelling.BUILD_TRAINING_TABLE_SQL),
    (modelling.readmission_rate_overall, modelling.READMISSION_RATE_OVERALL_SQL),
    (modelling.readmission_rates_by_age_band, modelling.READMISSION_RATES_BY_AGE_BAND_SQL),
    (modelling.null_profile, modelling.NULL_PROFILE_SQL),
    (modelling.label_index, modelling.LABEL_INDEX_SQL),
    (modelling.encode_categories, modelling.ENCODE_CATEGORIES_SQL),
    (modelling.encode_serving_categories, modelling.ENCODE_SERVING_CATEGORIES_SQL),
    (modelling.feature_vectors, modelling.FEATURE_VECTORS_SQL),
    (modelling.category_arity, modelling.CATEGORY_ARITY_SQL),
    (modelling.training_csv_round_trip, modelling.TRAINING_CSV_ROUND_TRIP_SQL),
    (modelling.bernoulli_sample, modelling.BERNOULLI_SAMPLE_SQL),
    (modelling.equal_width_age_histogram, modelling.EQUAL_WIDTH_AGE_HISTOGRAM_SQL),
    (modelling.age_band_cohort, modelling.AGE_BAND_COHORT_SQL),
    (modelling.comorbidity_histogram, modelling.COMORBIDITY_HISTOGRAM_SQL),
    (modelling.age_histogram, modelling.AGE_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, sf):
    source = sf_dir(sf)
    assert_same_rows(job(spark, source), duck_for(source), sql)


def test_csv_round_trip_keeps_types(spark):
    source = sf_dir("sf0.001")
    back = modelling.training_csv_round_trip(spark, source)
    want = modelling.training_table(spark, source).schema
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in want]


def test_reference_values_cover_each_band(spark):
    source = sf_dir("sf0.01")
    chunks = modelling.cohort_reference_values(spark, source).collect()
    got = Counter()
    for r in chunks:
        assert len(r["ages"]) == len(r["severities"]) == len(r["mortalities"]) <= 10_000
        for triple in zip(r["ages"], r["severities"], r["mortalities"]):
            got[(r["age_band"], *triple)] += 1
    sql = f"""WITH {modelling._COHORT_CTE}
      SELECT age_band, round_even(age * 100, 0) / 100 AS a, round_even(avg_severity * 100, 0) / 100 AS s,
             round_even(avg_mortality * 100, 0) / 100 AS m FROM cohort"""
    want = Counter(rows_of_duck(duck_for(source), sql, ["age_band", "a", "s", "m"]))
    assert got == want


def test_reference_values_small_chunks(spark):
    """With a tiny chunk size every chunk respects the bound and nothing is lost."""
    from readmit.operators.cohorts import cohort_reference_values

    cohort = modelling.age_band_cohort(spark, sf_dir("sf0.001"))
    total = cohort.count()
    chunks = cohort_reference_values(cohort, chunk_rows=7).collect()
    assert all(len(r["ages"]) <= 7 for r in chunks)
    assert sum(len(r["ages"]) for r in chunks) == total
    per_band = Counter(r["age_band"] for r in chunks)
    for band, n in per_band.items():
        numbers = sorted(r["chunk"] for r in chunks if r["age_band"] == band)
        assert numbers == list(range(n))


def test_bernoulli_sample_size_and_partition_independence(spark):
    from readmit.operators.sampling import bernoulli_sample

    table = modelling.training_table(spark, sf_dir("sf0.01"))
    n = table.count()
    kept = bernoulli_sample(table, 0.2, seed=5).select("hadm_id").collect()
    again = bernoulli_sample(table.repartition(7), 0.2, seed=5).select("hadm_id").collect()
    assert sorted(kept) == sorted(again)
    assert abs(len(kept) - 0.2 * n) <= 4 * (0.16 * n) ** 0.5
