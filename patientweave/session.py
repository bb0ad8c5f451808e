"""Session helpers: shared scratch folders and settings for large runs."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for the batch job on a cluster. Adaptive execution re-plans joins at
# run time, coalesces small shuffle partitions and splits skewed join
# partitions, which matters because one placeholder identifier can hold a large
# share of the address rows.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # streaming state (one latest objection per patient) kept in RocksDB on
    # local disk rather than in executor memory
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_cluster_settings(spark: SparkSession) -> None:
    """Apply the runtime settings the batch job is tuned for."""
    for key, value in CLUSTER_SETTINGS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """Root of the shared folder the cluster names in ``spark.checkpoint.dir``.

    The checkpoint folder is the one location every executor can reach, so
    lineage cuts, streaming progress and read-back outputs live under it. Only
    a local session without that setting gets a private temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        # a folder set on the context directly serves the whole session
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="patientweave-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder path under the shared root for one run of one job."""
    return f"{shared_dir(spark)}/patientweave/{purpose}/{uuid.uuid4().hex}"


def fixed_dir(spark: SparkSession, purpose: str, key: str) -> str:
    """The same folder under the shared root for every run of one job on one
    input, so a rerun replaces the previous run's outputs."""
    digest = hashlib.sha256(key.encode("utf-8")).hexdigest()[:20]
    return f"{shared_dir(spark)}/patientweave/{purpose}/{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, reading the cluster's setting."""
    shared_dir(spark)


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``file`` or ``folder`` for a path in any store that Spark reads, null if nothing is there."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(found):
        return None
    return "folder" if store.getFileStatus(found).isDirectory() else "file"
