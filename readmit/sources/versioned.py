"""Versioned folders with a commit log: whole replacement without partial reads.

A writer puts each new version of a table (or a saved model) in a fresh
folder ``<base>/<version>`` and, only after that folder is complete,
writes a marker ``<base>/_commits/<version>.json`` (written under a temporary
name, then renamed into place).  Readers take the greatest
committed version.  A reader therefore sees either the old version or the
new one, never a half-written folder, and no job ever overwrites a folder
that another job may be reading.

Version names sort in publish order: they start with a zero-padded
ordering key (an event time in microseconds, or the publish time).
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F



def new_version(order_key: int | None = None, suffix: str | None = None) -> str:
    """A version name that sorts after earlier keys: ``<20-digit key>-<suffix>``."""
    key = time.time_ns() // 1000 if order_key is None else int(order_key)
    return f"{key:020d}-{suffix if suffix is not None else uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it (local, HDFS, object store)."""
    fs, hadoop_path = _fs(spark, path)
    return bool(fs.exists(hadoop_path))


def _commit_entries(spark: SparkSession, base: str) -> list[dict]:
    fs, log = _fs(spark, f"{base}/_commits")
    if not fs.exists(log):
        return []
    out = []
    for status in fs.listStatus(log):
        name = status.getPath().getName()
        if not name.endswith(".json") or name.startswith((".", "_")):
            continue
        stream = fs.open(status.getPath())
        try:
            reader = spark.sparkContext._jvm.java.io.BufferedReader(
                spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            out.append(json.loads(reader.readLine()))
        finally:
            stream.close()
    return out


def commits(spark: SparkSession, base: str) -> DataFrame | None:
    """The commit log of ``base`` as a small DataFrame, or None when nothing was committed yet."""
    entries = _commit_entries(spark, base)
    if not entries:
        return None
    rows = [(e["version"], e.get("rows"), e.get("note", "")) for e in entries]
    return spark.createDataFrame(rows, "version string, rows long, note string")


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Name of the greatest committed version, or None."""
    versions = [e["version"] for e in _commit_entries(spark, base)]
    return max(versions) if versions else None


def commit_entry(spark: SparkSession, base: str, version: str) -> dict | None:
    """The commit marker of ``version`` (version, rows, note), or None when it is not committed."""
    for e in _commit_entries(spark, base):
        if e["version"] == version:
            return e
    return None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the file system that holds ``path`` (written, then renamed)."""
    fs, final = _fs(spark, path)
    _, tmp = _fs(spark, f"{path}.{uuid.uuid4().hex[:8]}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, final):
        fs.delete(tmp, False)
        raise OSError(f"could not write {path}")


def commit(spark: SparkSession, base: str, version: str, rows: int | None = None, note: str = "") -> None:
    """Make ``<base>/<version>`` visible: write its marker under ``_commits`` and rename it into place.

    The marker is written under a temporary name and renamed, so a reader sees
    either no marker or a complete one.
    """
    body = json.dumps({"version": version, "rows": rows, "note": note,
                       "committed_at": time.strftime("%Y-%m-%dT%H:%M:%S", time.gmtime())})
    fs, log = _fs(spark, f"{base}/_commits")
    fs.mkdirs(log)
    write_text(spark, f"{base}/_commits/{version}.json", body)


def publish(df: DataFrame, base: str, version: str | None = None, note: str = "") -> tuple[str, int]:
    """Write ``df`` as a new Parquet version of ``base`` and commit it; returns (version, rows written).

    The row count is observed while writing, so no second pass is needed.
    """
    spark = df.sparkSession
    version = version or new_version()
    obs = Observation(f"publish_{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{base}/{version}")
    rows = int(obs.get["rows"])
    commit(spark, base, version, rows, note)
    return version, rows


def read_latest(spark: SparkSession, base: str, schema: str | None = None) -> DataFrame | None:
    """The greatest committed Parquet version of ``base``, or None."""
    version = latest_version(spark, base)
    if version is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{base}/{version}")
