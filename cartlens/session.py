"""Session settings and the shared working folder.

The analyses never change session settings; callers build the session. The
recommended settings turn on adaptive execution, which re-plans joins from
runtime sizes (broadcasting a side only when it is measured small), coalesces
small shuffle partitions and splits skewed join partitions (one staple
product can sit in most baskets).

Jobs that write tables (stored copies, reports, quarantine, stream state)
write under the shared folder named by ``spark.checkpoint.dir``, which on a
cluster must be storage every executor can reach.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming deduplication state grows with the orders seen; RocksDB keeps
    # it on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, app_name: str = "cartlens", shuffle_partitions: int | None = None
) -> SparkSession:
    """A session with the recommended settings; ``master`` is only set when given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir`` of the session.

    When it is unset, a local run (``local`` master) gets a fresh temporary
    folder, which also becomes the checkpoint folder; a cluster run must name
    one, since a machine-local folder is not reachable from every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="cartlens-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def _whole_path(path: str) -> str:
    """An absolute local path, or the path as it is when it names a file system."""
    return path if "://" in path else os.path.abspath(path)


def workspace(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable folder for one job's outputs over one input folder.

    The same job over the same input always writes to the same place, so a
    rerun replaces its earlier outputs; different inputs never collide.
    """
    tag = hashlib.sha1(_whole_path(data_dir).encode()).hexdigest()[:10]
    return os.path.join(shared_root(spark), "cartlens", f"{job}-{tag}")


def database_name(job: str, data_dir: str) -> str:
    """Catalogue database name for one job over one input folder."""
    tag = hashlib.sha1(_whole_path(data_dir).encode()).hexdigest()[:10]
    return f"cartlens_{job}_{tag}"
