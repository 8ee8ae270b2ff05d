"""Relational tables: the ledger, the commit log and the key-value write log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, path: str | None = None, *, jdbc_url: str | None = None,
               table: str | None = None, partition_column: str | None = None,
               lower: int | None = None, upper: int | None = None,
               num_partitions: int | None = None, properties: dict | None = None) -> DataFrame:
    """Read a table from parquet, or over JDBC split into parallel range reads."""
    if jdbc_url is None:
        return spark.read.parquet(path)
    if partition_column:
        return spark.read.jdbc(jdbc_url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=num_partitions,
                               properties=properties or {})
    return spark.read.jdbc(jdbc_url, table, properties=properties or {})
