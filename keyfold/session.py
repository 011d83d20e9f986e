"""Session settings and the shared work folder jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job session wants: adaptive execution (coalesces small shuffle
# partitions, splits skewed ones, switches a join to broadcast only once the
# measured size of a side is small), UTC, Arrow, and
# streaming state in RocksDB on local disk rather than on the heap, since the
# streaming jobs remember every line key they have counted.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "keyfold", **conf: str) -> SparkSession:
    """A session with :data:`DEFAULT_CONF` plus ``conf`` (dots written as ``__``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **{k.replace("__", "."): v for k, v in conf.items()}}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the session has none (a local run or a test), a fresh folder is made
    and set; on a cluster the setting must be given, since a machine-local
    folder is not visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote client has no SparkContext; only the setting can name the folder.
        if configured:
            return configured.rstrip("/")
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster") from None
    current = sc.getCheckpointDir() or configured
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="keyfold-checkpoints-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run's files."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
