"""Remove line runs that repeat earlier ones, within and across documents.

A run counts as a copy if it has enough characters.  Every longer run is a union
of such runs that are as short as possible, so it is enough to compare the
shortest ones: the one that starts at each line and the one that ends there.
Prefix doubling names them: runs of 1, 2, 4, 8 ... lines get a name from the names
of their halves, and two overlapping names of that kind give the name of a run of
any length.  Of runs with equal names the first, by doc_id and line, stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from readmit.llm.words import mix
from readmit.session import materialize

LEAST_CHARS = 10  # a run with fewer characters is too common to be a copy


def shortest_runs(chars: np.ndarray, least_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """First line and length of the shortest runs with enough characters that start or end at each line."""
    total = np.concatenate(([0], np.cumsum(chars)))
    place = np.arange(len(chars))
    end = np.searchsorted(total, total[:-1] + least_chars, "left")
    start = np.searchsorted(total, total[1:] - least_chars, "right") - 1
    from_here, to_here = end <= len(chars), start >= 0
    runs = np.concatenate((np.stack((place, end - place))[:, from_here], np.stack((start, place + 1 - start))[:, to_here]), axis=1)
    return tuple(np.unique(runs, axis=1))


def name_runs(lines: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Names of runs of lines, equal for equal runs, from the names of runs of 1, 2, 4, 8 ... lines."""
    out, names, size = np.zeros(len(start), np.uint64), lines, 1
    while len(names):
        now = np.flatnonzero((length >= size) & (length < 2 * size))
        out[now] = mix(mix(names[start[now]] + length[now].astype(np.uint64)) + names[start[now] + length[now] - size])
        if not (length >= 2 * size).any():
            break
        names, size = mix(mix(names[:-size]) + names[size:]), 2 * size
    return out


def _runs(docs: DataFrame, least_chars: int) -> DataFrame:
    """The named shortest runs of all documents: name, doc_id, version, line and length."""

    def found(batches):
        for batch in batches:
            for i, version, names, chars in zip(*(batch[c] for c in ("doc_id", "version", "names", "chars"))):
                start, length = shortest_runs(chars.values.to_numpy(), least_chars)
                name = name_runs(names.values.to_numpy().view(np.uint64), start, length).view(np.int64)
                same = lambda value: pa.array([value.as_py()] * len(start), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(name), same(i), same(version), pa.array(start), pa.array(length)], ["name", "doc_id", "version", "line", "length"])

    lines = F.split("text", "\n", -1)
    texts = docs.where("text is not null").select(
        "doc_id", F.xxhash64("text").alias("version"), F.transform(lines, lambda x: F.xxhash64(x)).alias("names"),
        F.transform(lines, lambda x: F.char_length(F.trim(x)).cast("long")).alias("chars"))
    return texts.mapInArrow(found, "name long, doc_id long, version long, line long, length long")


def repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Line runs that copy an earlier one: doc_id, version (of the text), line (from 0) and length.

    Within a text a copy starts after the first run's end, so that the first run stays whole.
    """
    runs = _runs(docs.select(F.col("doc_id").cast("long"), "text"), least_chars)
    firsts = materialize(
        runs.groupBy("name").agg(F.min(F.struct("doc_id", "version", "line")).alias("first"), F.max(F.struct("doc_id", "version", "line")).alias("last"))
        .where("first != last").drop("last"), "repeated-runs")
    apart = "first.doc_id is distinct from doc_id or first.version != version or first.line + length <= line"
    return runs.join(firsts, "name").where(apart).select("doc_id", "version", "line", "length").distinct()


def remove_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Delete later copies of line runs from the texts; documents without any other text go.

    A run counts if its lines have at least ``least_chars`` characters without
    outer spaces.  All columns stay; n_chars, where there is one, is the new
    length.  Null and empty texts stay as they are.  Rows equal in doc_id and
    text count as one document.
    """
    repeated = materialize(
        repeated_lines(docs, least_chars).groupBy("doc_id", "version").agg(F.collect_list(F.struct("line", "length")).alias("repeated")), "repeated-lines")
    # Numbered columns can't clash with those of the join.
    names = [f"c{i}" for i in range(len(docs.columns))]
    key, text = (names[docs.columns.index(c)] for c in ("doc_id", "text"))
    size = names[docs.columns.index("n_chars")] if "n_chars" in docs.columns else None
    rows = docs.toDF(*names).withColumns({"doc_id": F.col(key).cast("long"), "version": F.xxhash64(text)})
    marked = rows.join(repeated, ["doc_id", "version"], "left")

    def cut(batches):
        for batch in batches:
            texts = []
            for whole, runs in zip(batch[text].to_pylist(), batch["repeated"]):
                lines = whole.split("\n")
                start, length = (runs.values.field(name).to_numpy() for name in ("line", "length"))
                covered = np.zeros(len(lines) + 1, np.int64)
                np.add.at(covered, start, 1)
                np.add.at(covered, start + length, -1)
                texts.append("\n".join([line for line, gone in zip(lines, np.cumsum(covered).tolist()) if not gone]))
            new = {text: pa.array(texts, pa.string())}
            if size:
                new[size] = pa.array(map(len, texts), pa.int64()).cast(batch[size].type)
            yield pa.RecordBatch.from_arrays([new.get(c, batch[c]) for c in names], names)

    changed = marked.where("repeated is not null").select(*names, "repeated").mapInArrow(cut, docs.toDF(*names).schema)
    kept = changed.where(F.trim(F.translate(text, "\n\t\r", "")) != "")
    return marked.where("repeated is null").select(names).union(kept).toDF(*docs.columns)
