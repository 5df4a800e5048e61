"""Session settings the jobs rely on, and the shared working folder.

Jobs that cut lineage or write intermediate results use the cluster's shared
checkpoint folder named by ``spark.checkpoint.dir``.  It is read from the
session; a folder is chosen here only when the setting is absent and Spark
runs in local mode (tests, a laptop).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="eavcast-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/eavcast/{purpose}-{uuid.uuid4().hex[:12]}"


def configure(spark: SparkSession) -> SparkSession:
    """Settings the jobs assume: UTC session time and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark
