"""The corpus pipeline over small made-up folders."""

import random
import tempfile

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

rng = random.Random(9)
WORDS = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(500)]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, version string, known string"  # the last two clash with the stages' columns


def prose(n):
    return " ".join(rng.choices(WORDS, k=n)).capitalize() + "."


def folder_of(spark, texts):
    folder = tempfile.mkdtemp(prefix="corpus-")
    rows = [(i, t, "en", None, len(t or ""), "v", "k") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 3 != 0), 0) for i in range(0, len(texts), 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def texts():
    notice, twin = "This made-up notice stands in many documents.", prose(120)
    key = "Zx9Qm2Lp7Vt4Kd8Rw3Hn"  # opens nothing
    return [f"{notice}\n{prose(60)}" for _ in range(30)] + [twin, twin, twin + " more", f"{prose(50)} {key} {prose(5)}", None, ""]


def test_each_stage_takes_effect_and_keeps_the_columns(spark, texts):
    folder = folder_of(spark, texts)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.columns
    for name, stage in corpus_pipeline.STAGES[1:4]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
        assert docs.columns == before
    left = {r.doc_id: r for r in docs.collect()}
    assert sum("notice stands" in (r.text or "") for r in left.values()) == 1
    assert len({30, 31, 32} & set(left)) == 1 and "[SECRET]" in left[33].text
    assert all(r.n_chars == len(r.text or "") and (r.version, r.known) == ("v", "k") for r in left.values())
    packed = corpus_pipeline.STAGES[4][1](spark, docs, folder)
    assert {r.doc_id for r in packed.collect()} == set(left)


def test_whole_run_with_repeated_rows_and_without_rows(spark, texts):
    folder = folder_of(spark, texts)
    spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 9").write.mode("append").parquet(f"{folder}/more.parquet")
    spark.read.parquet(f"{folder}/more.parquet").write.mode("append").parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() > 0
    assert corpus_pipeline.run(spark, folder_of(spark, texts[:0])).count() == 0
