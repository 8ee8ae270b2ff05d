"""Appending to an existing relational table: parquet folder or JDBC."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def append_parquet(rows: DataFrame, path: str) -> None:
    """Append rows to an existing parquet table; never creates it."""
    if not table_exists(rows.sparkSession, path):
        raise FileNotFoundError(f"table {path} does not exist; it is never created here")
    rows.write.mode("append").parquet(path)


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 2000, tasks: int = 6, retries: int = 10,
                backoff_ms: int = 3000) -> None:
    """Batched inserts into an existing JDBC table, retried as a whole.

    The table must exist (Spark's JDBC append would create a missing one).
    ``tasks`` caps concurrent connections; each sends ``batch_size`` rows per
    batch.  A retry redoes the whole write, so callers compute new rows (skip
    known keys) inside the retried step.
    """
    props = dict(properties or {})
    spark = rows.sparkSession
    spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) t", properties=props).schema
    for attempt in range(retries + 1):
        try:
            (rows.coalesce(tasks).write.mode("append")
             .option("batchsize", batch_size).option("numPartitions", tasks)
             .jdbc(url, table, properties=props))
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(backoff_ms / 1000.0)
