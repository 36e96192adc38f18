"""Session settings and the shared work folder.

Jobs that write (landed tables, run outputs, saved models, stream
checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
private folder of its own, created for the purpose.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.utils import AnalysisException

# Settings every job relies on: UTC dates and timestamps, adaptive execution
# (runtime re-planning, partition coalescing and skew-join splitting).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "shelfcast") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


PART_OF_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def join_by_part_of_keys(spark: SparkSession) -> None:
    """Let joins use rows that are dealt out by a part of their keys, unless the session says otherwise.

    Rows dealt out by store and product then join daily tables where they are.
    """
    if spark.conf.get(PART_OF_KEYS, None) is None:
        spark.conf.set(PART_OF_KEYS, "false")


# A sales row takes about six bytes in its file and many times that in memory, so files are
# read in small stretches.  Rows are dealt into many parts, which adaptive execution joins
# again up to a size.  A task then holds as many rows of a large table as of a small one.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}


def bounded_tasks(spark: SparkSession) -> None:
    """Keep the rows that one task joins or groups bounded as tables grow, unless the session says otherwise."""
    for name, value in TASK_SIZES.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def run_once(spark: SparkSession, path: str, write: Callable[[], object]) -> str:
    """``path``, after ``write`` has filled it; an earlier ``write`` that finished is not repeated.

    The mark beside ``path`` is written last, so half-written output is never used.
    """
    try:
        spark.read.parquet(f"{path}_done")
    except AnalysisException:
        write()
        spark.range(1).write.mode("overwrite").parquet(f"{path}_done")
    return path


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, models and checkpoints.

    Also makes sure ``DataFrame.checkpoint`` has a folder to write to.  Read
    from ``spark.checkpoint.dir``.  When it is unset and the session is
    local, a fresh private folder is made and registered as the checkpoint
    folder; a cluster session without the setting is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="shelfcast-")
    spark.sparkContext.setCheckpointDir(path)
    return path
