"""Session settings and the shared checkpoint folder.

Jobs read ``spark.checkpoint.dir`` from the session: on a cluster it names a
shared folder every executor can reach.  A session without it (a local test
run) gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for large runs: adaptive execution re-plans joins and partition counts
# at run time and splits skewed shuffle partitions.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "namelink", **conf: str) -> SparkSession:
    """A session with the scale settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SCALE_SETTINGS, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be set (``spark.checkpoint.dir``), since executors on
    other machines write there; a machine-local folder would be lost with its
    machine.  Only a local-mode session without it gets a private folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="namelink-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run's intermediate output."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def written(rows: DataFrame) -> DataFrame:
    """``rows``, written to a new table in the shared checkpoint folder and read back.

    Like a checkpoint this cuts the lineage, but the result starts with the size it has on
    disk.  Spark takes a join to be as large as the product of its sides, and checkpoints
    keep that estimate: in a loop of joins the number grows so many digits that planning a
    round takes longer than running it and fills the driver.
    """
    path = scratch_dir(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
