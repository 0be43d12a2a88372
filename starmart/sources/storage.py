"""Durable, versioned table storage on any Hadoop-compatible file system.

Parquet folders cannot be updated in place, and overwriting a folder that the same
plan reads destroys it.  Every writer here therefore writes a *new* folder and only
then makes it visible:

* ``publish`` writes a set of tables into a fresh run folder and commits the run by
  adding a marker file; readers see the newest committed run only, so a failed run
  leaves the previous tables readable.
* Spark's own ``_SUCCESS`` file marks a finished folder for append-style layouts.

File-system calls go through Hadoop's ``FileSystem`` so the same code works on local
disks, HDFS and object stores.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from starmart.session import storage_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file holding ``text``."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run (staging only)."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when Spark finished writing ``folder`` (its job committed ``_SUCCESS``)."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def source_fingerprint(*parts: str) -> str:
    """Short stable name for state derived from the given source paths."""
    digest = hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()
    return digest[:16]


# Version of the on-disk state layout; state written under another version is never read.
STATE_LAYOUT = "starmart-v4"
# Session setting that separates independent sets of state under one storage root.
NAMESPACE_CONF = "spark.starmart.stateNamespace"


def state_dir(spark: SparkSession, *names: str) -> str:
    """A folder under the shared storage root for one kind of durable state.

    ``spark.starmart.stateNamespace`` (default ``default``) keeps separate sets of
    history, marts and stream progress apart, e.g. for a clean rebuild.
    """
    namespace = spark.conf.get(NAMESPACE_CONF, "default")
    return "/".join([storage_root(spark), STATE_LAYOUT, namespace, *names])


def new_run_id() -> str:
    """Sortable id for a write run: UTC time to the microsecond plus a random suffix."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def committed_runs(spark: SparkSession, root: str) -> list[str]:
    """Run ids under ``root`` whose commit marker exists, oldest first."""
    return [name for name in list_children(spark, f"{root}/_commits") if not name.startswith(".")]


def current_run(spark: SparkSession, root: str) -> str | None:
    runs = committed_runs(spark, root)
    return runs[-1] if runs else None


def publish(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    partition_by: dict[str, list[str]] | None = None,
) -> str:
    """Write every table of one run, then commit the run; returns the run id.

    Tables are written in the order given.  Nothing becomes visible to ``read_current``
    until all writes succeeded and the commit marker is in place.
    """
    run_id = new_run_id()
    for name, df in tables.items():
        writer = df.write.mode("overwrite")
        cols = (partition_by or {}).get(name)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(f"{root}/runs/{run_id}/{name}")
    touch(spark, f"{root}/_commits/{run_id}", run_id)
    return run_id


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the newest committed run under ``root``."""
    run_id = current_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no committed run under {root}")
    return spark.read.parquet(f"{root}/runs/{run_id}/{name}")
