"""Streaming jobs: the final output after a stop and restart equals the batch result."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pyarrow.compute as pc

from readmit.plans import model_jobs, worklist
from readmit.streaming.scoring import score_batches_stream
from readmit.streaming.worklist import worklist_history_stream, worklist_snapshot_stream
from tests.conftest import sf_dir


def _write_part(table, folder, name):
    pq.write_table(table, os.path.join(folder, name))


def test_batch_scores_survive_restart(spark):
    source = sf_dir("sf0.01")
    batches = pq.read_table(os.path.join(source, "discharge_batches.parquet"))
    ids = sorted(set(batches.column("batch_id").to_pylist()))
    first = batches.filter(pc.is_in(batches["batch_id"], value_set=batches["batch_id"].unique().slice(0, len(ids) // 2)))
    rest = batches.filter(pc.invert(pc.is_in(batches["batch_id"], value_set=first["batch_id"].unique())))
    inbox = tempfile.mkdtemp(prefix="batches-in-")
    out = tempfile.mkdtemp(prefix="batches-out-")
    _write_part(first.slice(0, first.num_rows // 2), inbox, "discharge_batches-1.parquet")
    _write_part(first.slice(first.num_rows // 2), inbox, "discharge_batches-2.parquet")
    score_batches_stream(spark, source, stream_dir=inbox, output_dir=out)
    # Later files: the other batches, and a repeat of rows already scored.
    _write_part(rest, inbox, "discharge_batches-3.parquet")
    _write_part(first.slice(0, 50), inbox, "discharge_batches-4.parquet")
    got = score_batches_stream(spark, source, stream_dir=inbox, output_dir=out).collect()
    want = model_jobs.score_admissions(spark, source).collect()
    assert len(got) == len({(r["batch_id"], r["hadm_id"]) for r in got})
    assert sorted(got) == sorted(want)


def test_history_and_snapshot_streams_survive_restart(spark):
    source = sf_dir("sf0.1")
    docs = pq.read_table(os.path.join(source, "record_docs.parquet"))
    order = sorted(range(docs.num_rows), key=lambda i: docs["received_at"][i].as_py())
    newest = order[-1]
    inbox = tempfile.mkdtemp(prefix="docs-in-")
    hist_out = tempfile.mkdtemp(prefix="hist-out-")
    snap_out = tempfile.mkdtemp(prefix="snap-out-")
    early = [i for i in order[: len(order) // 2]]
    for n, i in enumerate(early):
        _write_part(docs.slice(i, 1), inbox, f"record_docs-{n:03d}.parquet")
    worklist_history_stream(spark, source, stream_dir=inbox, output_dir=hist_out)
    worklist_snapshot_stream(spark, source, stream_dir=inbox, output_dir=snap_out)
    # The newest document arrives before some older, late ones; one document is re-sent.
    later = [newest] + [i for i in order[len(order) // 2:] if i != newest] + [early[0]]
    for n, i in enumerate(later):
        _write_part(docs.slice(i, 1), inbox, f"record_docs-{100 + n:03d}.parquet")
    hist = worklist_history_stream(spark, source, stream_dir=inbox, output_dir=hist_out)
    snap = worklist_snapshot_stream(spark, source, stream_dir=inbox, output_dir=snap_out)
    flat = worklist.flatten_record_docs(spark, source).select(*hist.columns)
    assert sorted(hist.collect()) == sorted(flat.collect())
    refreshed = worklist.refresh_worklist(spark, source).select(*snap.columns)
    assert sorted(snap.collect()) == sorted(refreshed.collect())


def test_streams_read_tables_stored_as_folders(spark):
    source = sf_dir("sf0.001")
    inbox = tempfile.mkdtemp(prefix="folders-in-")
    for name in ("record_docs", "discharge_batches"):
        rows = pq.read_table(os.path.join(source, f"{name}.parquet"))
        os.makedirs(os.path.join(inbox, f"{name}.parquet"))
        _write_part(rows.slice(0, 1), inbox, f"{name}.parquet/part-0.parquet")
        _write_part(rows.slice(1), inbox, f"{name}.parquet/part-1.parquet")
    run = lambda stream: stream(spark, source, stream_dir=inbox, output_dir=tempfile.mkdtemp(prefix="folders-out-"))
    hist, snap, scores = (run(s) for s in (worklist_history_stream, worklist_snapshot_stream, score_batches_stream))
    assert sorted(hist.collect()) == sorted(worklist.flatten_record_docs(spark, source).select(*hist.columns).collect())
    assert sorted(snap.collect()) == sorted(worklist.refresh_worklist(spark, source).select(*snap.columns).collect())
    assert sorted(scores.collect()) == sorted(model_jobs.score_admissions(spark, source).collect())


def test_history_is_empty_before_documents_arrive(spark):
    folders = [tempfile.mkdtemp(prefix="no-docs-") for _ in range(2)]
    assert worklist_history_stream(spark, sf_dir("sf0.001"), stream_dir=folders[0], output_dir=folders[1]).count() == 0
