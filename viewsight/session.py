"""Session helpers: the shared work folder and recommended settings.

Intermediate tables, streaming checkpoints and lineage cuts go to the shared
folder the cluster names in ``spark.checkpoint.dir`` (a location every
executor can reach), never to a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for; callers own the session and may apply
# them with `configure(spark)`. Adaptive execution sizes shuffle partitions
# at run time (coalescing small ones, splitting skewed join partitions); the
# RocksDB state store keeps large streaming state (redelivery filters) off
# the JVM heap.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (`spark.checkpoint.dir` or
    `SparkContext.setCheckpointDir`). Only a local-mode session without one
    gets a fresh folder of its own; on a cluster a missing setting is an
    error, because a machine-local folder is not shared by executors.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewsight-"))
        base = sc.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "No shared work folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach."
        )
    return base.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/viewsight/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame reused by several passes as Parquet in the shared folder and read it back.

    This cuts the lineage (a lost executor does not force recomputation from
    the scan) and, unlike an RDD checkpoint, computes the plan once and keeps
    a columnar copy that later passes scan with pruning.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
