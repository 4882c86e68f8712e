"""Spark session defaults and the shared work folder.

Jobs that write stores or streaming checkpoints put them under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``).  A local session without
that setting gets a fresh temporary folder, which is only meaningful when
driver and executors share one machine.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Rows that a task gets, about, when a large table is dealt out; this bounds the memory of its sorts and counts.
ROWS_PER_TASK = 1 << 18


def build_session(
    master: str | None = "local[*]",
    app_name: str = "lexiscope",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    With ``master=None`` the master comes from the launcher (``spark-submit``).
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if shuffle_partitions:  # otherwise the launcher's setting holds
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a fresh
    temporary folder is created and registered as the checkpoint folder.  On
    a cluster the setting is required, because a machine-local folder is not
    visible to every executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="lexiscope-")
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def enough_tasks(rows: DataFrame) -> int | None:
    """How many partitions keep tasks at ``ROWS_PER_TASK`` rows; None if Spark's own choice does.

    Counts ``rows``, so callers pass stored tables, whose files know their number of rows.
    """
    tasks = math.ceil(rows.count() / ROWS_PER_TASK)
    return tasks if tasks > rows.sparkSession.sparkContext.defaultParallelism else None
