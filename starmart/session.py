"""Spark session helpers and the shared folder for durable state."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings starmart recommends: no web UI, UTC session time, ANSI casts, adaptive execution
# with skew-join splitting, Arrow for the few pandas batch paths, and RocksDB for
# streaming state.  The jobs give the same results without them.
DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Streaming state (e.g. change ids seen) lives in RocksDB on local disk, not the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    app_name: str = "starmart",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or fetch a session with starmart's defaults, overridable by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Shared folder for history, marts, stream checkpoints and lineage cuts.

    The cluster names it in ``spark.checkpoint.dir``; that setting (or a checkpoint
    folder already set on the context) is always used.  Only a local-mode session
    with neither gets a private folder of its own, so a cluster never writes state
    to one machine's disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor shares"
            )
        root = tempfile.mkdtemp(prefix="starmart-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def with_small_parts(spark: SparkSession, part_bytes: int) -> SparkSession:
    """A session with the settings of ``spark`` whose tasks get at most about ``part_bytes`` each.

    This holds for the parts of a table that are read and for shuffled partitions that are joined.
    A task that counts by a nearly unique key keeps every key it gets in memory, and Spark's usual
    part of 128 MB can hold more than ten million of them.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    to_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        session.conf.set(key, str(min(part_bytes, to_bytes(spark.conf.get(key)))))
    return session


# Target bytes of input per shuffle partition when sizing shuffles from the input.
PARTITION_BYTES = 128 * 1024 * 1024


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under ``paths`` (Hadoop content summary, no data read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        if fs.exists(hpath):
            total += fs.getContentSummary(hpath).getLength()
    return total


def shuffle_partitions_for(size: int, cores: int, partition_bytes: int = PARTITION_BYTES) -> int:
    """Shuffle partitions so each holds about ``partition_bytes`` of input, at least one per core."""
    return max(cores, -(-size // partition_bytes))


def tune_for_input(spark: SparkSession, paths: list[str]) -> int:
    """Set ``spark.sql.shuffle.partitions`` from the input size; adaptive execution then
    coalesces small partitions and splits skewed ones.  Returns the number set."""
    n = shuffle_partitions_for(input_bytes(spark, paths), spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(PARTITION_BYTES))
    return n
