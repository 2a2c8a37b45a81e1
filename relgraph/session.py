"""Session helpers: the shared working folder and a session for command-line use."""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_own_dirs: set[str] = set()  # working folders named by this process


def build_session(master: str | None = None, app_name: str = "relgraph",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution and skew-join splitting switched on.

    On a cluster pass ``master=None`` and let ``spark-submit`` decide; the
    shuffle partition count then comes from the cluster configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``).  Only a local session without one gets a fresh
    temporary folder; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="relgraph-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    path = f"{checkpoint_root(spark).rstrip('/')}/relgraph-{purpose}-{uuid.uuid4().hex[:12]}"
    _own_dirs.add(path)
    return path


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`new_work_dir` named in this process and that no later step reads."""
    if path not in _own_dirs:
        raise ValueError(f"not a working folder of this process: {path}")
    _own_dirs.remove(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to pre-partition iterative state."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Change settings of the session and put them back afterwards."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    Spark deletes them when the JVM collects the plans that made them, by
    default as late as every 30 minutes.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
