"""Record documents as a stream: an append-only history and a current snapshot.

* :func:`worklist_history_stream` flattens every arriving document into
  typed rows and appends them to a Parquet history table through Spark's
  file sink, whose commit log makes the appends exactly-once.  Re-sent
  documents are dropped with streaming state keyed on the document id (a
  re-sent document repeats the whole row), and entries repeated inside one
  document are dropped without state.
* :func:`worklist_snapshot_stream` keeps the worklist snapshot current: in
  each micro-batch the newest document (by arrival time, then id) is found,
  and if it is newer than the published snapshot its records are published
  as a new committed version.  Readers never see a half-written snapshot,
  and an older document arriving late never replaces a newer one.

Both keep progress in checkpoint folders below ``spark.checkpoint.dir`` and
can be stopped and restarted at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmit.plans.worklist import epoch_micros, event_version, publish_snapshot
from readmit.session import dataset_tag, work_path
from readmit.sources import documents as docs
from readmit.sources import versioned
from readmit.sources.tables import RECORD_DOCS

HISTORY_COLUMNS = ["doc_id", "batch_id", "received_at", "hadm_id", "subject_id", "admittime", "dischtime", "dob",
                   "readmission_risk"]


def document_stream(spark: SparkSession, stream_dir: str, name_glob: str = "record_docs*.parquet",
                    files_per_trigger: int = 100) -> DataFrame:
    """Record documents arriving in ``stream_dir`` as a stream, as single files or as folders of files."""
    stream = spark.readStream.schema(RECORD_DOCS).option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(f"{stream_dir}/{name_glob}")


def _first_entry_per_stay(entries: DataFrame) -> DataFrame:
    """A stay id, or none, listed twice in one document keeps its first entry (no state)."""
    env = docs.parsed(entries)
    items = F.col("env.documents")
    key = lambda e: F.coalesce(e["hadm_id"].cast("string"), F.lit(""))
    keys = F.transform(items, key)
    firsts = F.filter(items, lambda e, i: F.array_position(keys, key(e)) == i + 1)
    return env.select("doc_id", "batch_id", "received_at", F.col("env.count").cast("long").alias("declared_count"), F.explode(firsts).alias("e")).select(
        "doc_id", "batch_id", "received_at", "declared_count", F.col("e.hadm_id").alias("hadm_id"), F.col("e.patientInfo").alias("info")
    )


def worklist_history_stream(spark: SparkSession, source_dir: str, stream_dir: str | None = None,
                            output_dir: str | None = None) -> DataFrame:
    """Append the flattened records of every arriving document to the history table, exactly once."""
    base = output_dir or work_path(spark, "streams", dataset_tag(source_dir), "record_history")
    stream = document_stream(spark, stream_dir or source_dir).dropDuplicates(["doc_id"])
    rows = _first_entry_per_stay(stream).select(
        "doc_id", "batch_id", "received_at", "hadm_id", *docs.record_fields(), "declared_count"
    )
    query = (
        rows.writeStream.format("parquet")
        .option("path", f"{base}/table")
        .option("checkpointLocation", f"{base}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(rows.schema).parquet(f"{base}/table").select(*HISTORY_COLUMNS)


def worklist_snapshot_stream(spark: SparkSession, source_dir: str, stream_dir: str | None = None,
                             output_dir: str | None = None) -> DataFrame:
    """Keep the worklist snapshot equal to the records of the newest document seen so far."""
    base = output_dir or work_path(spark, "streams", dataset_tag(source_dir), "worklist_snapshot")
    store = f"{base}/snapshots"

    def publish_newest(batch: DataFrame, epoch_id: int) -> None:
        row = batch.agg(F.max(F.struct("received_at", "doc_id")).alias("k")).first()
        if row is None or row["k"] is None:
            return
        received_at, doc_id = row["k"]["received_at"], row["k"]["doc_id"]
        version = event_version(epoch_micros(received_at), "d", doc_id)
        current = versioned.latest_version(spark, store)
        if current is not None and current >= version:
            return
        one = batch.filter(F.col("doc_id") == F.lit(doc_id)).limit(1)
        records = docs.entries(one).select("hadm_id", *docs.record_fields()).select(*docs.RECORD_COLUMNS)
        publish_snapshot(records, store, version)

    query = (
        document_stream(spark, stream_dir or source_dir).writeStream.foreachBatch(publish_newest)
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    snap = versioned.read_latest(spark, store)
    if snap is None:
        return spark.createDataFrame([], "hadm_id long, subject_id long, admittime timestamp_ntz, "
                                         "dischtime timestamp_ntz, dob timestamp_ntz, age double, "
                                         "readmission_risk double")
    return snap.select("hadm_id", "subject_id", "admittime", "dischtime", "dob", "age", "readmission_risk")
