"""Session helpers: a tuned local session for tests and the shared work folder.

Jobs that write tables or cut lineage use the folder the cluster names in
``spark.checkpoint.dir``.  It is read from the session; only a local-mode
session without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "tickstack", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the operators assume.

    UTC session time keeps trade dates and delivery instants stable; AQE
    coalesces small shuffles and splits skewed ones at run time; streaming state
    (one row per symbol, or every snapshot id for de-duplication) is kept in
    RocksDB on local disk rather than on the JVM heap.  Without
    ``shuffle_partitions`` a local session uses 8 and a cluster keeps its own setting.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions is None and (master or "").startswith("local["):
        shuffle_partitions = 8
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (builder
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.streaming.stateStore.providerClass",
                    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
            .config("spark.ui.enabled", "false")
            .getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``, set up for ``checkpoint()``.

    A session on a cluster must name one.  A local-mode session without one
    gets a fresh temporary folder, so tests run anywhere.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        current = sc.getCheckpointDir()
        if current:
            configured = current
        elif sc.master.startswith("local"):
            configured = tempfile.mkdtemp(prefix="tickstack-")
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared work folder for one job's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
