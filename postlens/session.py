"""Session helpers: a tuned local session for tests and tools, and the shared
folder that jobs use to cut lineage and keep stream state."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Settings that every job assumes: UTC wall clock, adaptive execution with
# skew-join splitting, and Arrow for the few pandas hand-offs.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # text rules are long expressions, and noting the Python line of each part takes seconds a job
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "postlens", driver_memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """A session with the defaults above; the UI stays off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", driver_memory)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor can reach; jobs write
    stream checkpoints, sink tables and fitted models below it. It is read
    from the session and never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs")
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/postlens/{job}-{uuid.uuid4().hex[:12]}"


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def ensure_context_checkpoint(spark: SparkSession) -> None:
    """Point the context's checkpoint folder (used by ``DataFrame.checkpoint``)
    at the session's shared one when it has none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def cut_lineage(df, job: str = "table"):
    """``df`` computed once, written as a parquet table under the shared
    checkpoint folder, and read back.

    Later branches share the written table, a lost executor recomputes
    nothing before it, and the planner sees the real size of what follows.
    (A reliable ``checkpoint()`` computes an unpersisted frame twice, and
    persisting it first costs more than it saves on small inputs.)
    """
    path = work_folder(df.sparkSession, job)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
