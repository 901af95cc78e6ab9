"""Where jobs keep their tables, staging data and streaming checkpoints.

On a cluster these locations must be shared storage. They come from the
session: ``spark.trendsmith.warehouse`` if set, else a folder inside the shared
checkpoint folder named by ``spark.checkpoint.dir``. A local session with
neither setting gets a fresh temporary folder, which is only acceptable
because a local session has a single machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.trendsmith.warehouse"


def _get_conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Taken from ``spark.checkpoint.dir``, else from a checkpoint folder already
    set on the context. A local session with neither gets a fresh temporary
    folder; any other session must name a shared folder.
    """
    sc = spark.sparkContext
    root = _get_conf(spark, "spark.checkpoint.dir")
    if root is None:
        current = sc.getCheckpointDir()
        if current is not None:
            return current.rstrip("/")
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder; "
                               "jobs cut lineage and stage tables there")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trendsmith-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse(spark: SparkSession) -> str:
    """Root folder of the stored tables of this engine."""
    root = _get_conf(spark, WAREHOUSE_CONF)
    if root is None:
        root = checkpoint_root(spark) + "/trendsmith-warehouse"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the warehouse for one run of ``job``.

    Jobs that are called without explicit table locations keep their tables
    here, so that two runs never share state by accident.
    """
    return f"{warehouse(spark)}/{job}/{uuid.uuid4().hex}"


# SQL settings the jobs rely on. Adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
# Constraint propagation is switched off because the wide, validated event
# rows make it derive a large number of redundant constraints and spend most
# of the planning time on them; filters are pushed down explicitly instead.
# The folders of a table are listed by at most 64 tasks, not by one task each.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to a session (idempotent)."""
    for k, v in JOB_SETTINGS.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    checkpoint_root(spark)
    return spark
