"""The ledger's keys in folders by hash, so that a load reads only those it may meet.

``<index>/bucket=<n>`` holds keys, each with the load that added it.  A load notes
its keys before it writes their rows.  Where a load finds keys of its own, an
earlier try has come at least that far, and only then is the ledger itself read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundhouse.schemas import LEDGER_KEY
from roundhouse.sinks.keyed_table import bucket_of
from roundhouse.sinks.table import table_exists

_SCHEMA = f"{LEDGER_KEY} string, load string, bucket int"


class KeyIndex:
    """An index in the folder ``path``; ``ledger`` is read once, if there is no index yet.

    All writers of the ledger must keep the index.  ``buckets`` must stay the same;
    choose so many that a load of usual size meets few of them, or leave it where
    loads are large: then only the keys are read and not the ledger's other columns.
    """

    def __init__(self, spark: SparkSession, path: str, ledger: DataFrame, buckets: int = 32):
        self.spark, self.path, self.buckets = spark, path, buckets
        if not table_exists(spark, f"{path}/_SUCCESS"):
            self.add(ledger, "")

    def add(self, rows: DataFrame, load: str) -> None:
        """Note the keys of ``rows`` as added by ``load``."""
        keys = rows.select(LEDGER_KEY, F.lit(load).alias("load"), bucket_of(F.col(LEDGER_KEY), self.buckets).alias("bucket"))
        keys.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(self.path)

    def near(self, rows: DataFrame) -> DataFrame:
        """The known keys in the buckets of ``rows``."""
        hit = rows.select(bucket_of(F.col(LEDGER_KEY), self.buckets).alias("bucket")).distinct().collect()
        return self.spark.read.schema(_SCHEMA).parquet(self.path).where(F.col("bucket").isin([r["bucket"] for r in hit]))

    def unwritten(self, rows: DataFrame, load: str, ledger: DataFrame) -> DataFrame:
        """The ``rows`` that ``load`` has yet to write to the ledger, now noted as its own.

        ``rows`` has one row per key and is read several times.
        """
        near = self.near(rows)
        fresh = rows.join(near.where(F.col("load") != load), LEDGER_KEY, "left_anti")
        own = near.where(F.col("load") == load)
        if own.isEmpty():
            self.add(fresh, load)
            return fresh
        self.add(fresh.join(own, LEDGER_KEY, "left_anti"), load)
        return fresh.join(ledger.select(LEDGER_KEY), LEDGER_KEY, "left_anti")
