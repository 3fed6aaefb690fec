"""The document manifest against a plain recursive version."""

import hashlib

import pytest
from pyspark.sql import functions as F

from readmit.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars int, text string, leaf string, slot int"  # the last two clash with results


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes, at, node):
    """Top node of a run-of-eight tree, and the siblings and the top as seen from one node's replaced value."""
    siblings = []
    while len(nodes) > 1:
        run = at // 8 * 8
        left, right = "".join(nodes[run:at]), "".join(nodes[at + 1 : run + 8])
        siblings += [left, right]
        node = digest(left, node, right)
        nodes, at = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], at // 8
    return nodes[0], siblings, node


def made_up_documents():
    rows = [(i * 37 - 900, "web", "en", 5, f"Text {i}") for i in range(600)]
    rows += [(i, None, None, None, None) for i in range(9)] + [(7, "a", "", 0, ""), (2**62, "b", "fr", 1, "É"), (-(2**62), "b", "fr", 1, "X")]
    return [(*r, "x", 1) for r in rows + [(1, "c", f"l{i}", 1, "One") for i in range(9)]]


def expected(rows, change):
    languages = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in languages}
    leaves = {lang: [leaf_of(r) for r in trees[lang]] for lang in languages}
    tops = [climb(leaves[lang], 0, "")[0] for lang in languages]
    found = set()
    for n, lang in enumerate(languages):
        for i, row in enumerate(trees[lang]):
            top, lower, node = climb(leaves[lang], i, leaf_of(change(row)))
            root, upper, node = climb(tops, n, node)
            found.add((row[0], leaf_of(row), top, root, digest(*lower, *upper), node, node == root))
    return found


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), DOCS).repartition(3)


def test_manifest_equals_recursive_version(docs):
    change = lambda r: (*r[:4], r[4].lower(), *r[5:]) if r[4] is not None and r[0] % 3 == 0 else r
    received = {"text": F.when(F.pmod("doc_id", F.lit(3)) == 0, F.lower("text")).otherwise(F.col("text"))}
    found = [tuple(r) for r in manifest.build_manifest(docs, received).collect()]
    assert set(found) == expected(made_up_documents(), change) and len(found) == len(made_up_documents())
    assert {r[-1] for r in found} == {True, False}


def test_trees_of_several_segments(spark):
    rows = [(i * 5, "s", "en", i, "t", "", 0) for i in range(9000)]
    found = {tuple(r) for r in manifest.build_manifest(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == expected(rows, lambda r: r)


def test_repeated_missing_and_no_rows(spark, docs):
    root = lambda rows: manifest.build_manifest(rows).select("root").distinct().collect()
    assert root(docs.union(docs)) == root(docs)
    other = spark.createDataFrame([(7, "other", "en", 1, "version", "", 0), (None, None, None, None, None, None, None)], DOCS)
    both = manifest.build_manifest(docs.union(other))
    assert both.where("verified").count() == len(made_up_documents()) + 2
    assert both.select("root").distinct().collect() != root(docs)
    assert manifest.build_manifest(docs.limit(0)).count() == 0
