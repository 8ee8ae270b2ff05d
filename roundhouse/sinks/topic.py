"""Writing records to a topic (Kafka) or to a topic folder of parquet records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundhouse.schemas import RECORD_COLUMNS
from roundhouse.sources.topics import is_folder

DEFAULT_PARTITIONS = 6


def assign_partition(key: Column, partitions: int = DEFAULT_PARTITIONS) -> Column:
    """Topic partition of a key: equal keys always share a partition."""
    return F.pmod(F.hash(key), F.lit(partitions)).cast("int")


def to_records(kv: DataFrame, topic: str, partitions: int = DEFAULT_PARTITIONS,
               timestamp: Column | None = None) -> DataFrame:
    """``key, value`` rows -> a record frame as a topic would store them.

    Offsets are unique 64-bit ids assigned where the rows are (no shuffle, no
    single writer); they are distinct within each partition and may have gaps,
    as topic offsets may.
    """
    ts = timestamp if timestamp is not None else F.current_timestamp()
    return kv.select("key", "value", F.lit(topic).alias("topic"),
                     assign_partition(F.col("key"), partitions).alias("partition"),
                     F.monotonically_increasing_id().alias("offset"),
                     ts.cast("timestamp").alias("timestamp"))


def write_topic_folder(records: DataFrame, path: str, mode: str = "append") -> None:
    """Append records to a topic folder (parquet, one sub-folder per partition).

    Offsets go on after the last one that each partition holds.
    """
    spark = records.sparkSession
    if mode == "append" and is_folder(spark, path):
        last = spark.read.parquet(path).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_next"))
        records = records.join(F.broadcast(last), ["topic", "partition"], "left").withColumn(
            "offset", F.col("offset") + F.coalesce("_next", F.lit(0)))
    records.select(*RECORD_COLUMNS).write.mode(mode).partitionBy("partition").parquet(path)


def publish_batch(entries: DataFrame, path: str, topic: str, batch_id: int, partitions: int = DEFAULT_PARTITIONS) -> None:
    """Append the ``key, value`` text of one micro-batch to a topic folder, once however often it is tried.

    The batch number fixes each record's place: its folder, which a repeated batch
    overwrites, and the upper half of its offset.  So later batches have higher
    offsets, and one task writes a topic partition, as a broker would.
    """
    rows = entries.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                          assign_partition(F.col("key").cast("binary"), partitions).alias("partition"))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    records = rows.repartition(partitions, "partition").select(
        "key", "value", F.lit(topic).alias("topic"), "partition", (F.lit(batch_id << 33) + place).alias("offset"),
        F.current_timestamp().alias("timestamp"))
    records.select(*RECORD_COLUMNS).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def latest_records(records: DataFrame) -> DataFrame:
    """The last record of each key: what a compacted topic keeps."""
    last = F.max(F.struct("offset", *[c for c in RECORD_COLUMNS if c not in ("key", "offset")])).alias("last")
    return records.groupBy("key").agg(last).select(*[c if c == "key" else f"last.{c}" for c in RECORD_COLUMNS])


def write_kafka(records: DataFrame, servers: str, topic: str | None = None) -> None:
    """Write ``key, value`` (and optional ``topic``/``partition``) rows to Kafka."""
    writer = records.write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic:
        writer = writer.option("topic", topic)
    writer.save()
