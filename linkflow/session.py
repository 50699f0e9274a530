"""Session settings and the shared working folder for durable job state.

Streaming checkpoints, landed message folders and stored tables must live on
storage every executor and a restarted driver can reach.  Jobs take that
folder from the session's ``spark.checkpoint.dir``; only a local-mode session
without one gets a private folder made for it.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that suit every job in the package: adaptive execution re-plans
# shuffles at run time (coalescing small partitions, splitting skewed ones),
# and simulation time is never a wall-clock time, so UTC avoids zone shifts.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "linkflow",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the package's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session runs in
    local mode, a private folder is made and registered as the checkpoint
    directory; on a cluster an unset value is an error, because a folder on
    the driver's disk is invisible to executors and lost with the driver.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared, durable folder"
        )
    root = tempfile.mkdtemp(prefix="linkflow-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


# Input bytes per shuffle partition when a job sizes its own shuffles.
BYTES_PER_PARTITION = 128 * 1024 * 1024


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (file-system metadata only)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def partitions_for(spark: SparkSession, size_bytes: int,
                   per_partition: int = BYTES_PER_PARTITION) -> int:
    """Shuffle partitions for ``size_bytes`` of input, at most the session's setting."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(configured, -(-size_bytes // per_partition)))


@contextmanager
def shuffle_partitions(spark: SparkSession, partitions: int | None):
    """Run a block with ``spark.sql.shuffle.partitions`` set to ``partitions``.

    Used around starting a streaming query on a fresh checkpoint: the query
    keeps the value as its number of state partitions for its whole life,
    and the session's own setting is restored at once.
    """
    if partitions is None:
        yield
        return
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
