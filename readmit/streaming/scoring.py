"""Score discharge batches as they arrive, exactly once across restarts.

The batch table is read as a file stream.  Repeated (batch_id, hadm_id)
pairs are dropped with streaming state, so a pair that arrives again in a
later micro-batch is not scored twice.  Each micro-batch is scored in
``foreachBatch`` with the model loaded and the stays' features brought up to date
once when the stream starts, so that no micro-batch reads a raw table.  Its
rows are written to a folder named after the micro-batch id; a micro-batch
replayed after a failure rewrites the same folder, so a restart neither
duplicates nor loses rows.  Progress and the dedupe state live in the
checkpoint folder below the shared ``spark.checkpoint.dir``.

The dedupe state holds one entry per scored pair, the same size as the
output; there is no watermark because a batch's rows may arrive arbitrarily
late and must still be scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmit.plans.feature_store import refresh_store, score_from_store
from readmit.plans.model_jobs import load_model
from readmit.session import dataset_tag, materialize, work_path
from readmit.sources import versioned
from readmit.sources.tables import DISCHARGE_BATCHES

OUTPUT_SCHEMA = "batch_id long, hadm_id long, readmission_risk double"


def batch_stream(spark: SparkSession, stream_dir: str, name_glob: str = "discharge_batches*.parquet",
                 files_per_trigger: int = 100) -> DataFrame:
    """Discharge batches arriving in ``stream_dir`` as a stream, as single files or as folders of files."""
    stream = spark.readStream.schema(DISCHARGE_BATCHES).option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(f"{stream_dir}/{name_glob}")


def score_batches_stream(spark: SparkSession, source_dir: str, stream_dir: str | None = None,
                         output_dir: str | None = None) -> DataFrame:
    """Run the scoring stream over everything available and return the scored pairs.

    ``stream_dir`` is the folder batches arrive in (default: the source
    folder); the stays, patients and DRG tables are read from
    ``source_dir``.  Calling it again resumes from the checkpoint.
    """
    model, _ = load_model(spark, source_dir)
    features = materialize(refresh_store(spark, source_dir), "stay-features")
    base = output_dir or work_path(spark, "streams", dataset_tag(source_dir), "batch_scores")

    pairs = (
        batch_stream(spark, stream_dir or source_dir)
        .filter(F.col("hadm_id").isNotNull())
        .select("batch_id", "hadm_id")
        .dropDuplicates(["batch_id", "hadm_id"])
    )

    def score_micro_batch(batch: DataFrame, epoch_id: int) -> None:
        score_from_store(model, features, batch).write.mode("overwrite").parquet(
            f"{base}/data/epoch={epoch_id}"
        )

    query = (
        pairs.writeStream.foreachBatch(score_micro_batch)
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return scored_output(spark, base)


def scored_output(spark: SparkSession, base: str) -> DataFrame:
    """Everything the stream has written so far."""
    if not versioned.path_exists(spark, f"{base}/data"):
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    return spark.read.schema(OUTPUT_SCHEMA).parquet(f"{base}/data").select("batch_id", "hadm_id", "readmission_risk")
