"""Spark session settings and the shared working folder.

Jobs that store intermediate or final tables (splits, models, snapshots,
stream checkpoints) write below the folder that the cluster names in
``spark.checkpoint.dir``.  That folder is shared by every executor, so a
job that loses an executor can re-read what was written.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for timestamp casts, adaptive
# execution to size shuffles and split skewed join partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "readmit",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a private folder is made
    and registered, so single-machine runs work out of the box.  A cluster
    session must name a shared folder; a machine-local one would be lost
    with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for job output"
            )
        root = tempfile.mkdtemp(prefix="readmit-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the library's area of the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), "readmit", *parts])


def dataset_tag(source_dir: str) -> str:
    """Short stable tag for an input folder, used to keep per-input outputs apart."""
    name = os.path.basename(source_dir.rstrip("/")) or "data"
    digest = hashlib.sha1(source_dir.encode("utf-8")).hexdigest()[:10]
    return f"{name}-{digest}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan only
    once (a reliable RDD checkpoint recomputes an uncached plan to write
    it) and stores columnar files.  A lost executor cannot lose the result.
    """
    spark = df.sparkSession
    path = work_path(spark, "materialized", f"{label}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
