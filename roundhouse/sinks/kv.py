"""The key-value store as a table, or a real store through a client factory."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundhouse.sources.topics import is_folder


def write_kv_table(entries: DataFrame, path: str) -> None:
    """Set the entries of each ``key`` in a parquet store, in string or hash layout.

    Each call adds one numbered write.  It replaces the keys it carries and
    leaves every other key as it is.
    """
    spark = entries.sparkSession
    last = spark.read.parquet(path).agg(F.max("write")).first()[0] if is_folder(spark, path) else None
    entries.write.parquet(f"{path}/write={0 if last is None else last + 1}")


def read_kv_table(spark: SparkSession, path: str) -> DataFrame:
    """The store's contents: each key's rows from the last write that carries it."""
    rows = spark.read.option("mergeSchema", "true").parquet(path)
    latest = rows.groupBy("key").agg(F.max("write").alias("write"))
    return rows.join(latest, ["key", "write"]).drop("write")


def write_kv_store(entries: DataFrame, client_factory: Callable[[], object],
                   layout: str = "string", ttl_column: str | None = None) -> None:
    """Set every entry in an external store, one pipelined client per task.

    ``client_factory`` builds a client with ``pipeline()`` returning an object
    with ``set(key, value)``, ``hset(key, mapping=...)``, ``expireat(key, ts)``
    and ``execute()`` (the common Redis client interface).  A later set of a
    key replaces the earlier value, so retries are harmless.
    """
    def write_partition(rows: Iterable) -> None:
        client = client_factory()
        pipe = client.pipeline()
        for n, row in enumerate(rows, start=1):
            if layout == "hash":
                pipe.delete(row["key"])
                pipe.hset(row["key"], mapping=row["value"])
            else:
                pipe.set(row["key"], row["value"])
            if ttl_column and row[ttl_column] is not None:
                pipe.expireat(row["key"], row[ttl_column])
            if n % 1000 == 0:
                pipe.execute()
        pipe.execute()

    entries.foreachPartition(write_partition)


def hash_entries(fields: DataFrame) -> DataFrame:
    """``key, field, value`` rows -> one row per key with a field map (hash layout)."""
    return fields.groupBy("key").agg(F.map_from_entries(
        F.collect_list(F.struct("field", "value"))).alias("value"))
