"""Session settings and the shared folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are written for.  ANSI mode stays on (the Spark 4
#: default), AQE re-plans joins from runtime sizes and splits skewed
#: partitions, and all times are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Database dumps are often Latin-9 (ISO-8859-15), which the CSV reader
    # accepts only with the JVM's full list of charsets.
    "spark.sql.legacy.javaCharsets": "true",
}


def build_session(master: str = "local[*]", app_name: str = "reelmart",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


#: Shuffled bytes that a task reads, and Spark's default.  Order lines are narrow and
#: compress well: 64 MB of them are millions of rows, which take a gigabyte to sort.
TASK_BYTES, DEFAULT_TASK_BYTES = "4m", ("64MB", "64m", "67108864", "67108864b")
#: Shuffled bytes from which a join splits a task that reads far more than others, and
#: Spark's default.  A best-selling product is in a tenth of all lines, all in one task.
SKEWED_BYTES, DEFAULT_SKEWED_BYTES = "16m", ("256MB", "256m", "268435456", "268435456b")
#: Stored bytes that a task reads, and Spark's default.  Order lines take four or five bytes
#: each in Parquet: a task would read, and hold for a shuffle, thirty million of them.
READ_BYTES, DEFAULT_READ_BYTES = "16m", ("128MB", "128m", "134217728", "134217728b")
#: Order lines for which a shuffle has a partition of its own.  Few partitions take more
#: lines each as the tables grow; Spark joins those that turn out small.
TASK_LINES = 500_000


def bound_tasks(spark: SparkSession, lines: int = 0) -> None:
    """Let tasks read ``READ_BYTES`` of tables or ``TASK_BYTES`` of a shuffle, and split those of ``SKEWED_BYTES``.

    A size that is set to another value than Spark's default stays.  Shuffles start with
    enough partitions for tables of ``lines`` order lines, or with more if the session says so.
    """
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    wanted = -(-lines // TASK_LINES)
    if wanted > max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(spark.conf.get(key, None) or 0)):
        spark.conf.set(key, str(wanted))
    for key, size, default in (
            ("spark.sql.files.maxPartitionBytes", READ_BYTES, DEFAULT_READ_BYTES),
            ("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES, DEFAULT_TASK_BYTES),
            ("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", SKEWED_BYTES, DEFAULT_SKEWED_BYTES)):
        if spark.conf.get(key) in default:
            spark.conf.set(key, size)


#: Documents that Python takes at a time, and Spark's default.  Texts are long: ten thousand
#: of them take hundreds of megabytes, as each is held several times while it is read.
BATCH_ROWS, DEFAULT_BATCH_ROWS = "1000", "10000"


def bound_batches(spark: SparkSession) -> None:
    """Let Python take ``BATCH_ROWS`` documents at a time; a number other than Spark's default stays."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key) == DEFAULT_BATCH_ROWS:
        spark.conf.set(key, BATCH_ROWS)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set by the deployment (it has to be
    visible to every executor).  In local mode, where the driver is the only
    machine, a fresh folder under the system temp dir is created and
    registered when nothing is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelmart-"))
    return spark.sparkContext.getCheckpointDir()


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder below the checkpoint root for one run of ``job``."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/reelmart/{job}/{uuid.uuid4().hex}"


def materialize(df, job: str):
    """Write ``df`` once as Parquet below the checkpoint root and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan only
    once, and the files survive the loss of any executor.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
