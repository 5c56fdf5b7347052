"""Session defaults and the shared folders a run writes to.

Jobs that write tables (bronze ingestion, vault and star builds, layout
rewrites, streaming sinks) need a location every executor can reach.  The
cluster names one in ``spark.checkpoint.dir``; a run creates a fresh folder
under it so that concurrent runs never overwrite each other and a rerun never
reads the path it is writing.  Set ``vaultspark.warehouse.dir`` to write
somewhere else.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "vaultspark.warehouse.dir"

# Largest join side (bytes) that may be broadcast to every executor.
BROADCAST_LIMIT = 10 * 1024 * 1024

# Of written tables.  It halves hash keys, whose hexadecimal digits the default leaves as they are.
COMPRESSION = "zstd"


def build_session(master: str = "local[*]", app_name: str = "vaultspark",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the warehouse relies on.

    UTC session time so calendar dates of timestamps are stable, AQE on so
    joins and shuffle sizes are re-planned from runtime statistics (skewed
    join partitions are split, small sides become broadcasts only once their
    real size is known), and no web UI.  A join side is broadcast only when
    its planned or measured size is under ``BROADCAST_LIMIT``; beyond it the
    join is a shuffle join.  The number of shuffle partitions is the cluster's
    own setting unless ``shuffle_partitions`` names one.  The fair scheduler lets concurrent table writes
    of one load share the cores.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.autoBroadcastJoinThreshold", str(BROADCAST_LIMIT))
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", str(BROADCAST_LIMIT))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.scheduler.mode", "FAIR")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode.

    On a cluster the folder must be shared storage named by the deployment;
    a machine-local temporary folder would lose data with its executor, so
    an unset value there is an error.
    """
    existing = checkpoint_dir(spark)
    if existing:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(existing)
        return existing
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running vaultspark jobs")
    folder = tempfile.mkdtemp(prefix="vaultspark-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables, under the warehouse or checkpoint folder."""
    root = spark.conf.get(WAREHOUSE_CONF, None) or ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def checkpointed(df):
    """``df`` computed once and cut from its lineage in the shared checkpoint folder.

    Used where a job reads an intermediate result more than once; a lost
    executor then costs a re-read, not a recomputation of the whole lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """``df`` written once to a new folder of the shared storage and read back.

    Where joins follow each other in a loop this serves better than a
    checkpoint: the planner sees the table's real size, while the size it
    assumes for a checkpoint multiplies with every join before it.  It is also
    much smaller, since a checkpoint keeps rows as they lie in memory.
    """
    path = new_run_dir(df.sparkSession, "step")
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
