"""Session settings and the shared work folder.

Jobs that write intermediate tables (changelogs, key-value tables, ledger
appends, streaming checkpoints) put them under the folder the cluster names
in ``spark.checkpoint.dir``, so they survive executor loss and are visible to
every node.  A private temporary folder is used only when Spark runs in local
mode and no checkpoint folder is configured (tests, a laptop).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution (coalesces small
# shuffle partitions, splits skewed join partitions), UTC for every
# timestamp conversion, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "roundhouse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def set_job_conf(spark: SparkSession) -> None:
    """Set what every job relies on, whatever the session was built with."""
    # Every time in the tables is UTC; day and hour boundaries are taken in UTC.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # An object that repeats a field name is still valid JSON; its last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work folder and read back, so that it is computed once."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    In local mode with neither set, a private temporary folder is created and
    registered as the checkpoint folder; on a cluster that is an error, since
    a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ABFS...) so jobs can write intermediate tables")
    root = tempfile.mkdtemp(prefix="roundhouse-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
