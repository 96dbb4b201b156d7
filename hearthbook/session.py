"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects.  Adaptive execution re-plans joins from runtime sizes
# (a broadcast only when the measured side is small, otherwise a shuffle join),
# splits skewed join partitions and coalesces small shuffle partitions.
# Runtime bloom filters let the small filtered fact side prune the event scan.
# Streaming totals keep one state entry per report key, so state lives in RocksDB
# (on local disk, checkpointed to the checkpoint folder) rather than executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut long lineages and keep their stored tables there, so it must be on
    storage every executor reaches.  When the setting is absent on a local-mode
    session (tests, a laptop), a fresh private folder is made and set; on a cluster
    an absent setting is an error, since a machine-local folder would lose data when
    an executor goes away.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="hearthbook-ckpt-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return sc.getCheckpointDir() or path


def job_output_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "outputs", job, uuid.uuid4().hex)
