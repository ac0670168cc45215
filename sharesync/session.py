"""Session helpers: the settings every job relies on, and the shared checkpoint folder."""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs depend on for correct results: instants are compared and
# formatted in UTC, and AQE re-plans joins from runtime sizes (skew splitting,
# broadcast conversion, empty-relation pruning).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


#: Makes Spark remove the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_stages: ContextVar[list[str] | None] = ContextVar("stages", default=None)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators need to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "sharesync",
                  driver_memory: str = "8g") -> SparkSession:
    """Build a session for local runs and tests; clusters pass their own session to ``configure``."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir``, or the folder set with ``setCheckpointDir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and return it with a short plan.

    Writes a Parquet table into a new folder under the shared checkpoint root and
    reads it back, so the data survives the loss of the executor that computed it,
    and the planner sees the real file sizes (a plain RDD checkpoint carries no
    size statistics, which makes the join size estimates of deep plans explode).
    Files that were shuffled on the way are removed once the table is written.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    if _stages.get() is not None:
        _stages.get().append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    if before != "true":  # another thread may have set it, and will set it back
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before != "true":
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession):
    """Remove the folders that ``cut_lineage`` wrote inside the block when it ends.

    Results must be written elsewhere before that, as no frame of the block can be read afterwards.
    """
    paths: list[str] = []
    token = _stages.set(paths)
    try:
        yield
    finally:
        _stages.reset(token)
        for path in paths:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
