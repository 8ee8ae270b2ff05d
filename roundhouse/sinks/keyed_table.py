"""A table with one row per key, kept in buckets by the hash of the key.

Setting rows rewrites the buckets that change and no other.  A write leaves a new
folder ``write=<n>`` with the whole contents of each bucket it changed; a bucket's
rows are those of its last complete write, so a write that fails changes nothing
and readers never see half of one.  There is one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def bucket_of(key: Column, buckets: int) -> Column:
    """The bucket of a key.  For a literal key Spark computes it before it lists files."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def numbered_folders(spark: SparkSession, path: str, name: str) -> dict[int, str]:
    """The folders ``<name>=<number>`` in ``path``, by number."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return {}
    names = [str(s.getPath().getName()) for s in files.listStatus(folder)]
    return {int(n.split("=")[1]): f"{path}/{n}" for n in names if n.startswith(f"{name}=")}


def _is_complete(spark: SparkSession, path: str) -> bool:
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


class KeyedTable:
    """The table in the folder ``path``; it starts empty.

    ``buckets`` counts for a new table only.  One task writes a bucket, so choose
    as many as keep a bucket at some hundred megabytes.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str = "key", buckets: int = 32):
        self.spark, self.key = spark, key
        self.schema = T.StructType.fromDDL(schema)
        self.buckets = next(iter(numbered_folders(spark, path, "buckets")), buckets)
        self.path = f"{path}/buckets={self.buckets}"

    def folders(self) -> dict[int, str]:
        """The folder that holds each bucket's rows."""
        found: dict[int, str] = {}
        writes = numbered_folders(self.spark, self.path, "write")
        for n in sorted(writes, reverse=True):
            if len(found) == self.buckets:
                break
            if _is_complete(self.spark, writes[n]):
                found = numbered_folders(self.spark, writes[n], "bucket") | found
        return found

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """All rows, or those of the listed buckets."""
        paths = [p for b, p in self.folders().items() if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def lookup(self, key: str) -> DataFrame:
        """The row of one key, if it is there, read from the key's own bucket."""
        own = self.spark.range(1).select(bucket_of(F.lit(key), self.buckets)).first()[0]
        return self.read([own]).where(F.col(self.key) == key)

    def set_rows(self, rows: DataFrame) -> list[int]:
        """Set the rows of the keys that ``rows`` holds and leave all others; return the rewritten buckets.

        ``rows`` has one row per key and is read several times.  Rows equal to
        what the table holds change nothing, so a repeated write writes nothing.
        """
        new = rows.select(*self.schema.names).withColumn("bucket", bucket_of(F.col(self.key), self.buckets))
        old = self.read(self._buckets_in(new))
        same = F.lit(True)
        for c in self.schema.names:
            same = same & (new[c].eqNullSafe(old[c]) if c != self.key else new[c] == old[c])
        touched = self._buckets_in(new.join(old, same, "left_anti"))
        if not touched:
            return []
        kept = self.read(touched).join(rows.select(self.key), self.key, "left_anti").withColumn(
            "bucket", bucket_of(F.col(self.key), self.buckets))
        number = max(numbered_folders(self.spark, self.path, "write"), default=-1) + 1
        (new.where(F.col("bucket").isin(touched)).unionByName(kept)
         .repartition("bucket").sortWithinPartitions("bucket", self.key)
         .write.partitionBy("bucket").parquet(f"{self.path}/write={number}"))
        return touched

    def _buckets_in(self, rows: DataFrame) -> list[int]:
        return sorted(r["bucket"] for r in rows.select("bucket").distinct().collect())
